"""Extract the main text of web pages using per-host template voting.

Scoring a page in isolation is unreliable: a long comment thread or teaser may outscore a short article.
Since pages from the same host share a few templates, each page votes for the normalised tag-and-class
path of its highest-scoring container. A second pass extracts text using the paths selected for each host.
"""

from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import add_computed_columns, temp_column_name, text_or_empty
from tallyhouse.llm.html_outline import parse_outline
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join

MIN_VOTE_SHARE = 0.2
MAX_BROADCAST_HOSTS = 200_000
_BY_SCORE = attrgetter("score")


def select_content_paths(
    pages: DataFrame, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return each ``host`` with its ``pages`` count and selected ``paths`` and ``path_ids``, most votes first.

    A path needs at least two votes and ``min_share`` of its host's total, which limits the paths per
    host. Ties are broken by path in ascending order. Pages without a host are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    host_pages_df = pages.select(_url_host().alias("host"), "html").filter("host <> ''")
    page_paths_df = add_computed_columns(
        host_pages_df, _vote_for_paths, "path string, path_id bigint", "html"
    )
    votes_df = materialize(
        page_paths_df.groupBy("host", "path", "path_id").agg(
            F.count("*").alias("votes")
        )
    )
    host_totals_df = materialize(
        votes_df.groupBy("host").agg(F.sum("votes").alias("pages"))
    )
    has_enough_votes = F.col("votes") >= F.greatest(
        F.col("pages") * min_share, F.lit(2)
    )
    ranked_paths = F.sort_array(
        F.collect_list(F.struct(-F.col("votes"), "path", "path_id"))
    ).alias("ranked")
    content_paths_df = (
        salted_join(votes_df, host_totals_df, "host", "path_id")
        .filter(has_enough_votes)
        .groupBy("host", "pages")
        .agg(ranked_paths)
    )
    return materialize(
        content_paths_df.selectExpr(
            "host", "pages", "ranked.path AS paths", "ranked.path_id AS path_ids"
        )
    )


def extract_main_text(
    pages: DataFrame,
    content_paths: DataFrame,
    broadcast_hosts: int = MAX_BROADCAST_HOSTS,
) -> DataFrame:
    """Add a ``text`` column with the main content of each full ``html`` page, one line per block, without boilerplate.

    Text is extracted from the first of the host's content paths present in the page. If none is present,
    or ``url`` is null or malformed, the page's highest-scoring container is used. Null or empty HTML gives
    an empty string. All rows are preserved, and any existing ``text`` column is overwritten.

    Paths for the ``broadcast_hosts`` largest hosts are broadcast. Only pages from the remaining,
    smaller hosts are shuffled.
    """
    host_hash_col = temp_column_name()
    path_ids_col = temp_column_name()
    top_hosts_df = content_paths.orderBy(F.desc("pages"), "host").limit(broadcast_hosts)
    broadcast_paths_df, all_paths_df = (
        df.select(F.xxhash64("host"), "path_ids").toDF(host_hash_col, path_ids_col)
        for df in (top_hosts_df, content_paths)
    )
    joined_df = pages.join(
        F.broadcast(broadcast_paths_df),
        F.xxhash64(_url_host()) == F.col(host_hash_col),
        "left",
    ).drop(host_hash_col)
    if content_paths.count() > broadcast_hosts:
        is_resolved = F.col(path_ids_col).isNotNull() | (_url_host() == "")
        unmatched_df = (
            joined_df.filter(~is_resolved)
            .drop(path_ids_col)
            .withColumn(host_hash_col, F.xxhash64(_url_host()))
        )
        joined_df = joined_df.filter(is_resolved).unionByName(
            salted_join(
                unmatched_df, all_paths_df, host_hash_col, "html", how="left"
            ).drop(host_hash_col)
        )
    extract_udf = F.arrow_udf(_extract_batch, "string")
    return joined_df.withColumn(
        "text", extract_udf(text_or_empty("html"), path_ids_col)
    ).drop(path_ids_col)


def _url_host() -> Column:
    """Extract the lowercase host from ``url``, or an empty string if there is none."""
    return F.lower(
        F.regexp_extract(
            text_or_empty("url"),
            r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]{1,253})",
            1,
        )
    )


def _vote_for_paths(pages: pa.Array) -> dict:
    best_containers = [
        max(parse_outline(html).containers(), key=_BY_SCORE)
        for html in pages.to_pylist()
    ]
    return {
        "path": [container.path() for container in best_containers],
        "path_id": [container.path_id for container in best_containers],
    }


def _extract_batch(pages: pa.Array, path_ids: pa.Array) -> pa.Array:
    return pa.array(
        (
            _extract_page_text(html.as_py(), page_path_ids.as_py() or [])
            for html, page_path_ids in zip(pages, path_ids)
        ),
        pa.string(),
    )


def _extract_page_text(html: str, path_ids: list[int]) -> str:
    outline = parse_outline(html)
    containers = outline.containers()
    matches_per_path = (
        [container for container in containers if container.path_id == path_id]
        for path_id in path_ids
    )
    return outline.text_of(
        max(next(filter(None, matches_per_path), containers), key=_BY_SCORE)
    )
