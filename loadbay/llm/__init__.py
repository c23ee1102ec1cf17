"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Multi-step operators run eagerly and persist their results
under ``spark.checkpoint.dir``. Nothing else in the library depends on this package.
"""

from loadbay.llm.byte_bpe import ByteBpe
from loadbay.llm.exact_dedup import StreamingDedup, deduplicate_files, drop_exact_copies
from loadbay.llm.jaccard_join import (
    Similarity,
    drop_near_copies,
    find_similar_pairs,
    link_similar_documents,
)
from loadbay.llm.katz import KatzModel
from loadbay.llm.mixing import Mix, named_weights, plan_mix, repeating_weights
from loadbay.llm.personal_data import find_personal_data, redact_personal_data
from loadbay.llm.quality import QualityClassifier
from loadbay.llm.token_store import ParquetLayout, TokenStore
from loadbay.llm.vector_dedup import StableHashing, link_near_vectors
from loadbay.llm.warc import Salvage, resolve_revisits, salvage_warc, write_warc

__all__ = [
    "ByteBpe",
    "KatzModel",
    "Mix",
    "ParquetLayout",
    "QualityClassifier",
    "Salvage",
    "Similarity",
    "StableHashing",
    "StreamingDedup",
    "TokenStore",
    "deduplicate_files",
    "drop_exact_copies",
    "drop_near_copies",
    "find_personal_data",
    "find_similar_pairs",
    "link_near_vectors",
    "link_similar_documents",
    "named_weights",
    "plan_mix",
    "redact_personal_data",
    "repeating_weights",
    "resolve_revisits",
    "salvage_warc",
    "write_warc",
]
