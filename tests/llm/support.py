"""Small test corpora and helpers. All texts, credentials and chat turns are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df
from tillroll.llm.shards import ShardJoin

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "kept size count model label shard block weight perplexity start position line high part "
    "key signature fingerprint paragraph row_id owner _part _place _lines _dropped"
).split()


class TextGenerator:
    """Generate synthetic text with Zipf-distributed word frequencies."""

    def __init__(
        self, seed: int, alphabet: str = "etaoinshrdlu", vocabulary: int = 400
    ):
        self._random = random.Random(seed)
        self.vocabulary = [
            "".join(self._random.choices(alphabet, k=2 + rank.bit_length() // 2))
            for rank in range(vocabulary)
        ]
        self._cumulative = list(
            accumulate(1 / rank for rank in range(1, vocabulary + 1))
        )

    def words(self, count: int) -> list[str]:
        return self._random.choices(
            self.vocabulary, cum_weights=self._cumulative, k=count
        )

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def sentences(self, count: int) -> str:
        return " ".join(
            f"{self.text(self._random.randint(1, 12))}." for _ in range(count)
        )

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for position in self._random.sample(range(len(words)), n_edits):
            words[position] = f"x{self._random.getrandbits(40)}"
        return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build documents with ids starting at 0 from texts or ``(text, lang, source)`` tuples."""
    rows = [
        (n, *(text if isinstance(text, tuple) else [text]))
        for n, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and duplicate ids."""
    generator = TextGenerator(7)
    normal_texts = [generator.sentences(14) for _ in range(4)]
    return [
        (1, None, "en", "a", None),
        (2, "", None, "a", 0),
        (3, " \t\r\n\x0b\x0c ", "en", None, 7),
        (4, "one", "en", "b", 3),
        (5, "Naïve 😀 İstanbul ſ x\x00y <|endoftext|> é ́ΟΔΟΣ", "tr", "É", 0),
        (6, "\n".join(generator.sentences(20) for _ in range(500)), "en", "b", 0),
        (7, "z" * 20_000, "en", "b", 20_000),
        (8, normal_texts[0], "en", "a", 0),
        (8, normal_texts[0], "en", "a", 0),
        (9, f"b {normal_texts[1]}", "en", "a", 0),
        (9, f"a {normal_texts[2]}", "en", "b", 0),
        (None, normal_texts[3], "en", "c", 0),
        (None, None, None, None, None),
        (-(2**63), normal_texts[0], None, None, None),
        (2**63 - 1, "one", "en", "", 3),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, edge_case_rows()))


def edge_case_texts() -> dict[int, str]:
    """Return the expected text for each edge-case document id after deduplication."""
    rows_desc = sorted(edge_case_rows(), key=lambda row: row[1] or "", reverse=True)
    return {doc_id: text or "" for doc_id, text, *_ in rows_desc if doc_id is not None}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("in the way") for name in _CONFLICTING_COLUMNS})


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()


def read_sample_texts(sample_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in read_sample_rows(sample_dir)}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    values = {
        row[0]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values) == len(rows)
    return values


def fraction_true(flags: Iterable[bool]) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def find_plan_nodes(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the ``names`` that appear in the physical plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in names if name in plan]


def track_lookup_row_counts(monkeypatch) -> list[int]:
    """Patch ``ShardJoin.ask`` to append each lookup's result row count to the returned list."""
    original_ask, counts = ShardJoin.ask, []

    def ask_and_count(*args, **kwargs) -> DataFrame:
        result_df = original_ask(*args, **kwargs)
        counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(ShardJoin, "ask", ask_and_count)
    return counts
