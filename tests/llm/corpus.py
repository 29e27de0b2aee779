"""Small synthetic corpora and reference implementations of the operators."""

import base64
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.byte_bpe import SPLIT_PATTERN
from meterflow.llm.tokenizing import vocabulary_path
from tests.support import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = {
    "en": "the of and to in a is it",
    "de": "der die und den von zu das mit",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "one",
    "It's  two spaces,\n\n\nthree breaks, and a tail  ",
    "<|endoftext|> and <|startoftext|> are plain text",
    "Ünïcödé İ ΣΑΣ ß é 東京 😀😀 ½ ٣ ▁mark",
    "a  b  c\u0085\nd　 e  f   g",
    "nul\x00byte and\x1fseparator \x1c end",
    "x" * 5000,
    "we'll.they'd,3.14,a..b, 's.",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random sentences in which about a third of the words are `lang` stop words."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        rare_word = "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(3, 9)))
        word = (
            rng.choice(COMMON_WORDS[lang].split())
            if rng.random() < 1 / 3
            else rare_word
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.08)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Create a documents DataFrame from texts, assigning sequential IDs from 0."""
    return make_documents(spark, enumerate(texts), lang)


def make_documents(
    spark: SparkSession, pairs: Iterable[tuple], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    rows = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return make_df(spark, DOCUMENTS, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns, which Spark can neither hash nor compare."""
    return df.withColumns({name: F.create_map(F.lit("a"), F.lit(1)) for name in names})


def read_table_rows(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def to_uint32_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def plain_bpe(name: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def plain_shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    shingles: dict[int, frozenset], threshold_pct: int = 80
) -> list[tuple[int, int]]:
    """Find all ID pairs that meet the Jaccard similarity threshold, using brute force."""
    return [
        (left, right)
        for left in shingles
        for right in shingles
        if left < right
        and (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]


def reference_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in pending_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
