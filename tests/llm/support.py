"""Synthetic corpus generators and assertions shared by the training-data operator tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import records

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus names that require quoting.
CLASHING_COLUMNS = """
    version salt size key span lines dropped dropped_key position line count class_id class_id_key text_id copies cell
    overlap found toxic score draw bucket offset start end rule day verdict_key capture section chars a.b Lines_Key
""".split()


def generate_text(seed, num_words):
    """Generate ``num_words`` random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def replace_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with a few partitions from tuples."""
    return spark.createDataFrame(list(rows), schema)


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def with_clashing_columns(df):
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_clashing_columns_survive(df):
    rows = records(df)
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_by_id(df, value_column, id_column="doc_id"):
    return {row[id_column]: row[value_column] for row in records(df)}


def ids(df, id_column="doc_id"):
    return sorted(
        (row[id_column] for row in records(df)),
        key=lambda value: (value is None, value),
    )


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def run_sql(data_dir, query, *table_names):
    """Run a DuckDB query over the named Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return records(pa.table(connection.sql(query).arrow()))
