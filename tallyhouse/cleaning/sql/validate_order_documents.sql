SELECT doc_seq, reject_reason FROM {{judged_versions}}
