"""Small test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "root",
    "row",
    "run",
    "length",
    "value",
    "score",
    "leaks",
    "kept",
    "_carried_0",
    "a.b",
)


class TextGenerator(random.Random):
    def words(self, count: int) -> list[str]:
        syllables = ["ka", "lo", "mi", "nu", "pé", "ro", "si", "tü", "va", "ze"]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.text(1)
        return " ".join(words)


def make_df(spark, schema: str, rows: Iterable[tuple], clashing: bool = False):
    """Create a three-partition DataFrame. If `clashing`, add `CONFLICTING_COLUMNS`, each filled with its own name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def documents(spark, rows: Iterable[tuple], clashing: bool = False):
    return make_df(spark, "doc_id long, text string", rows, clashing)


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in a deterministic order."""
    return sort_rows(
        tuple(row[name] for name in columns or df.columns)
        for row in df.toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (v is None, repr(v) if isinstance(v, list) else v) for v in row
        ],
    )


def shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
