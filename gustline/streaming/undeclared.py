"""Landing JSON into a table without a declared schema.

The first run looks at some files and gives each key the type that most of its values
have.  The schema is stored beside the table; later runs start from it and add keys they
meet as text columns.  Values that do not fit their column stay in ``_rescued_data``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.functions import landing as L
from gustline.sources import fs
from gustline.streaming.layers import Layer, run_available


def majority_types(lines: DataFrame, value: str = "value") -> DataFrame:
    """``name, type`` per key of the lines, in lower case: double or boolean if more than half of its values are, else string.

    Null values do not count, and of a key that a line has twice only the first does.
    """
    kinds = L.key_types(lines, value).where("first AND kind <> 'corrupt'")
    shares = kinds.groupBy(F.lower("key").alias("name")).agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in ("number", "boolean", "null")), F.count(F.lit(1)).alias("n")
    )
    most = (F.col("n") - F.col("null")) / 2
    kind = F.when(F.col("number") > most, "double").when(F.col("boolean") > most, "boolean").otherwise("string")
    return shares.select("name", kind.alias("type"))


def _typed(text: Column, kind: str) -> Column:
    """The value if it fits the type, else null."""
    if kind == "double":
        number = F.regexp_replace(text, '^"(NaN|[+-]?Infinity)"$', "$1")
        return F.when(number.rlike(L.NUMBER), number.try_cast("double"))
    return F.when(text.isin("true", "false"), text == "true") if kind == "boolean" else text


def parse_undeclared(lines: DataFrame, columns: list[dict], value: str = "value") -> DataFrame:
    """The lines with the given columns (``name``, ``type``) and ``_rescued_data``; blank lines are skipped.

    ``_rescued_data`` is a JSON object of the values that do not fit, or of the whole line
    under ``_raw`` if it is no JSON object.
    """
    staged = lines.where(~L.is_blank(F.col(value))).select(F.col(value).alias("__line"), L.as_map(F.col(value)).alias("__m"))
    keys = F.transform(F.map_keys("__m"), F.lower)
    texts = [F.get(F.map_values("__m"), (F.array_position(keys, c["name"]) - 1).cast("int")).alias(f"__{i}") for i, c in enumerate(columns)]
    texts = [F.when(F.array_contains(keys, c["name"]), t).alias(f"__{i}") for i, (c, t) in enumerate(zip(columns, texts, strict=True))]
    staged = staged.select("__line", F.col("__m").isNull().alias("__broken"), *texts)
    typed = [_typed(F.col(f"__{i}"), c["type"]) for i, c in enumerate(columns)]
    misfits = [
        F.when(F.col(f"__{i}").isNotNull() & t.isNull(), F.struct(F.lit(c["name"]).alias("key"), F.col(f"__{i}").alias("value")))
        for i, (c, t) in enumerate(zip(columns, typed, strict=True))
        if c["type"] != "string"
    ]
    rescued = F.when(F.col("__broken"), F.to_json(F.create_map(F.lit(L.RAW_KEY), F.col("__line"))))
    if misfits:
        kept = F.filter(F.array(*misfits), lambda x: x.isNotNull())
        rescued = F.when(F.size(kept) > 0, F.to_json(F.map_from_entries(kept))).otherwise(rescued)
    return staged.select(*(t.alias(c["name"]) for t, c in zip(typed, columns, strict=True)), rescued.alias(L.RESCUED))


@dataclass(frozen=True)
class UndeclaredTable:
    """Reads JSON-lines files that land in ``landing`` into the table ``name`` under ``root``."""

    root: str
    landing: str
    name: str = "landing_json"
    sample_files: int = 10
    max_files_per_trigger: int = 1000

    @property
    def table(self) -> Layer:
        return Layer(self.root, self.name)

    def stored(self, spark: SparkSession) -> dict:
        """The stored schema: ``run``, the number of the last run, and ``columns`` with ``name``, ``type`` and ``run``."""
        text = fs.read_text(spark, f"{self.table.schema_dir}/columns.json")
        return json.loads(text) if text else {"run": 0, "columns": []}

    def _store(self, spark: SparkSession, schema: dict) -> None:
        fs.write_text(spark, f"{self.table.schema_dir}/columns.json", json.dumps(schema))

    def _add(self, schema: dict, types: DataFrame, kind: str | None = None) -> dict:
        known = {c["name"] for c in schema["columns"]}
        found = [(r["name"], kind or r["type"]) for r in types.orderBy("name").collect()]  # one row per key
        new = [{"name": n, "type": t, "run": schema["run"]} for n, t in found if n not in known]
        return schema | {"columns": schema["columns"] + new}

    def run(self, spark: SparkSession) -> list:
        """Take all files that landed since the last run, then stop."""
        schema = self.stored(spark)
        schema["run"] += 1
        if schema["run"] == 1:
            lines = spark.read.option("recursiveFileLookup", True).text(self.landing).select("value", F.col("_metadata.file_path").alias("file"))
            sample = lines.select("file").distinct().orderBy("file").limit(self.sample_files)
            schema = self._add(schema, majority_types(lines.join(F.broadcast(sample), "file", "left_semi")))
        self._store(spark, schema)

        def take(batch: DataFrame, batch_id: int) -> None:
            before = self.stored(spark)
            widened = self._add(before, majority_types(batch), "string")
            if widened != before:  # stored before any row is written, so a replayed batch finds the same columns
                self._store(spark, widened)
            self.table.write_batch(parse_undeclared(batch, widened["columns"]), batch_id)

        stream = spark.readStream.option("maxFilesPerTrigger", self.max_files_per_trigger).option("recursiveFileLookup", "true")
        return run_available(stream.text(self.landing), take, self.table.checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        columns = [f"`{c['name'].replace('`', '``')}` {c['type']}" for c in self.stored(spark)["columns"]]
        return self.table.read(spark, schema=StructType.fromDDL(", ".join([*columns, f"{L.RESCUED} string"])))

    def columns(self, spark: SparkSession) -> DataFrame:
        """``column_name, data_type, added_in_run``, and how many lines have a fitting value (``filled``) or another (``rescued``)."""
        columns = self.stored(spark)["columns"]
        names = F.json_object_keys(L.RESCUED)

        def figures(c: dict) -> Column:
            value = F.col("`" + c["name"].replace("`", "``") + "`")
            misfit = F.array_contains(names, c["name"]) if c["type"] != "string" else F.lit(False)
            return F.struct(
                F.lit(c["name"]).alias("column_name"),
                F.lit(c["type"]).alias("data_type"),
                F.lit(c["run"]).alias("added_in_run"),
                F.count(value).alias("filled"),
                F.count_if(F.coalesce(misfit, F.lit(False))).alias("rescued"),
            )

        if not columns:
            return spark.createDataFrame([], "column_name string, data_type string, added_in_run int, filled bigint, rescued bigint")
        return self.read(spark).agg(F.array(*map(figures, columns)).alias("columns")).select(F.inline("columns"))
