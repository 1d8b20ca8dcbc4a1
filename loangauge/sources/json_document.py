"""Write a single JSON file whose arrays and objects are populated from DataFrames.

Spark serializes each row to a line of text and streams the lines to the file, so no array is ever held in
memory. The file is written by a single task, so use it for summaries rather than loan-level data.
"""

import json
import math
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from loangauge.sources.files import Location, Scratch


@dataclass(frozen=True)
class JsonMembers:
    """The serialized members of a JSON array or object, one ``text`` per row, and their enclosing ``brackets``."""

    brackets: str
    texts: DataFrame


def records(df: DataFrame) -> JsonMembers:
    """Build a JSON array with one object per row, preserving row order."""
    return JsonMembers("[]", df.select(_row_as_json(df).alias("text")))


def to_json_object(df: DataFrame) -> JsonMembers:
    """Build a JSON object from a single-row DataFrame, or an empty object if it has no rows."""
    return JsonMembers("{}", df.select(_strip_braces(_row_as_json(df)).alias("text")))


def to_json_map(df: DataFrame, key: str, value: str) -> JsonMembers:
    """Build a JSON object that maps each row's ``key`` to its ``value``. Keys must not be null."""
    entry_json = F.to_json(F.create_map(key, _non_finite_to_null(df.schema[value])))
    return JsonMembers("{}", df.select(_strip_braces(entry_json).alias("text")))


def write_document(
    spark: SparkSession, document: Mapping[str, object], path: str
) -> None:
    """Write nested dictionaries of plain values and ``JsonMembers`` to the file ``path`` as strict JSON.

    An existing file is replaced only after the new one is fully written.
    """
    literals, member_dfs = [""], []
    for fragment in _pieces(document):
        if isinstance(fragment, str):
            literals[-1] += fragment
        else:
            member_dfs.append(fragment)
            literals.append("")

    literals_df = spark.range(0, 1, numPartitions=1).select(
        F.posexplode(F.lit(literals)).alias("place", "text")
    )
    parts = [
        literals_df.select(
            (F.col("place") * 2).alias("part"),
            F.lit(0).cast("long").alias("serial"),
            "text",
        )
    ]
    parts += [
        member_df.select(
            F.lit(index * 2 + 1).alias("part"),
            F.monotonically_increasing_id().alias("serial"),
            "text",
        )
        for index, member_df in enumerate(member_dfs)
    ]
    next_serial = F.lead("serial").over(Window.partitionBy("part").orderBy("serial"))
    lines = (
        reduce(DataFrame.unionByName, parts)
        .repartition(1)
        .withColumn(
            "text", F.concat("text", F.when(next_serial.isNull(), "").otherwise(","))
        )
        .sortWithinPartitions("part", "serial")
    )
    with Scratch(spark, posixpath.dirname(path)) as staging_dir:
        lines.select("text").write.option("maxRecordsPerFile", 0).text(
            staging_dir.path, compression="none"
        )
        (part_file,) = staging_dir.find("part-*")
        Location(spark, part_file).publish_as(path)


def read_scalars(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a JSON document to one row per value. Its sections contain objects or arrays of objects.

    Use this to validate or compare published reports in SQL. Scalars directly under a section, such as
    report metadata, are omitted.
    """
    entry, value = F.col("entry"), F.col("value")
    document = spark.read.text(path, wholetext=True).select(
        F.parse_json("value").alias("document")
    )
    sections = document.select(
        F.explode(F.col("document").cast("map<string,variant>")).alias(
            "section", "entries"
        )
    )
    entries = sections.select(
        "section",
        F.explode(F.col("entries").cast("map<string,variant>")).alias("name", "entry"),
    )
    items = F.coalesce(entry.try_cast("array<variant>"), F.array(entry))
    objects = entries.select(
        "section", "name", F.posexplode(items).alias("position", "item")
    )
    fields = F.explode(F.col("item").try_cast("map<string,variant>")).alias(
        "field", "value"
    )
    is_string = F.schema_of_variant(value) == "STRING"
    return objects.select("section", "name", "position", fields).select(
        "section",
        "name",
        "position",
        "field",
        F.when(~is_string, value.try_cast("double")).alias("number_value"),
        F.when(is_string, value.cast("string")).alias("text_value"),
    )


def _pieces(value: object) -> Iterator[str | DataFrame]:
    """Yield literal JSON fragments and member DataFrames in document order."""
    if isinstance(value, JsonMembers):
        yield from (value.brackets[0], value.texts, value.brackets[1])
    elif isinstance(value, Mapping):
        yield "{"
        for index, (key, member) in enumerate(value.items()):
            yield f"{',' if index else ''}\n{json.dumps(key)}: "
            yield from _pieces(member)
        yield "}"
    else:
        yield json.dumps(value, allow_nan=False)


def _row_as_json(df: DataFrame) -> Column:
    return F.to_json(
        F.struct(*map(_non_finite_to_null, df.schema)), {"ignoreNullFields": "false"}
    )


def _non_finite_to_null(field: StructField) -> Column:
    """Return the column with NaN and infinite values replaced by null, since JSON cannot represent them."""
    value = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, DoubleType | FloatType):
        return F.when(F.abs(value) < math.inf, value).alias(field.name)
    return value


def _strip_braces(text: Column) -> Column:
    return text.substr(F.lit(2), F.length(text) - 2)
