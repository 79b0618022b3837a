"""DataFrame helpers for processing text with Arrow and selecting training data."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20


def text_or_empty(name: str) -> Column:
    """Cast a column to valid UTF-8 strings, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``SLICE_BYTES`` to limit memory use per task."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses its Python workers, whose allocators would otherwise retain it through later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_releasing_memory(batches: Iterator) -> Iterator:
    """Yield each batch, releasing unused memory before reading the next."""
    for batch in batches:
        yield batch
        release_memory()


def add_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.Array], Mapping],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which maps an array of non-null texts to named columns.

    Only the text column is sent to Python, and only once regardless of how often the new columns are
    referenced. Existing columns with the same names are overwritten.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            for batch_slice in iter_slices(texts):
                columns = compute(texts[batch_slice].cast(pa.string()))
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    struct_col = temp_column_name()
    computed_df = rows.withColumn(struct_col, compute_udf(text_or_empty(text))).drop(
        *output_schema.names
    )
    return computed_df.select("*", F.inline(F.array(struct_col))).drop(struct_col)


def deterministic_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the smallest hashes. Intended for DataFrames with narrow rows.

    Rows whose hash is well above the expected cutoff are filtered out first to keep the sort small.
    """
    row_hash = F.xxhash64(*rows.columns)
    is_candidate = row_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(rows.count(), 1)
    return rows.where(is_candidate).orderBy(row_hash, *rows.columns).limit(size)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label (0 or 1) per ``doc_id``, dropping nulls and documents with conflicting labels."""
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("best")
    )
    return label_range_df.where("quality = best").drop("best")
