"""Small test corpora. All text is synthetic."""

import math
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": "sk tr ø ng va lm rst je kv dr".split(),
    "south": "ba lu mi ña ro te qui zo ci pe".split(),
    "east": "да ни ко ст ра ве ль жу мо пы".split(),
}

# Names that collide with the operators' output and intermediate columns, and names that need quoting.
CLASHING_NAMES = (
    "key Score result raw features label fold size count shard slot kept weight block lines n_words n_tokens item_id "
    "probability prediction lang_pred component_id places found word rank vector tile _column_0 _block a.b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "south") -> str:
    """Generate text in a synthetic language, with few repeated words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "south", source) for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long texts, and duplicate rows, texts and IDs."""
    return [
        (0, None, "south", "web"),
        (1, "", "south", "web"),
        (2, " \n\t\r ", None, None),
        (3, "12 345 !!! \x00 😀", "north", "web"),
        (4, generate_text(4, 60_000), "south", "books"),
        (5, "ba" * 20_000, "south", "books"),
        (6, generate_text(6, 40, "north"), "north", "web"),
        (6, generate_text(6, 40, "north"), "north", "web"),
        (7, generate_text(6, 40, "north"), None, "web"),
        (8, generate_text(8, 40), "south", None),
        (8, generate_text(9, 40), "south", "web"),
        (None, generate_text(10, 40), "south", "web"),
    ]


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (vec_id, embedding, label) tuples."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_invalid_vectors() -> list[tuple]:
    vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]
    return [(-100 * n, vector, 0) for n, vector in enumerate(vectors, start=1)]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CLASHING_NAMES
            if name not in docs.columns
        ),
    )


def assert_input_columns_preserved(
    result: DataFrame, docs: DataFrame, *output_columns: str
) -> None:
    """Assert that the columns of `docs` come first and those added by `with_clashing_columns` are unchanged."""
    assert result.columns == [
        name for name in docs.columns if name.lower() not in output_columns
    ] + list(output_columns)
    table = result.toArrow()
    passthrough_columns = [
        name for name in CLASHING_NAMES if name.lower() not in output_columns
    ]
    assert {
        value for name in passthrough_columns for value in table[name].to_pylist()
    } == {"mine"}


def assert_no_python_udfs(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def read_table_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def assert_matches_reference_sql(result: DataFrame, sql: str, corpus_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(corpus_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def compute_roc_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC: the probability that a positive (label 1) scores higher than a negative (label 0)."""
    pairs = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in pairs if label == target] for target in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
