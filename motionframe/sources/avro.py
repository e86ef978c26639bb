"""Avro datasets: reading by the embedded schema and writing named records.

The Avro data source ships with Spark but its short name ``avro`` is only
registered when the spark-avro module is on the class path under that alias;
the file format class name works in both cases.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro dataset using the schema embedded in its files."""
    return spark.read.format(AVRO).load(path)


def string_record_schema(name: str, namespace: str, fields: list[str]) -> str:
    """Avro schema JSON for a record of non-null string fields."""
    return json.dumps(
        {
            "type": "record",
            "name": name,
            "namespace": namespace,
            "fields": [{"name": f, "type": "string"} for f in fields],
        }
    )


def write_avro(
    df: DataFrame,
    path: str,
    record_name: str = "Log",
    namespace: str = "readings",
    mode: str = "errorifexists",
    schema_json: str | None = None,
) -> None:
    """Write ``df`` as Avro records; by default refuse an existing output folder."""
    writer = df.write.format(AVRO).mode(mode).option("recordName", record_name).option(
        "recordNamespace", namespace
    )
    if schema_json is not None:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def write_string_records(
    df: DataFrame, path: str, record_name: str = "Log", namespace: str = "readings", mode: str = "errorifexists"
) -> None:
    """Write all-string columns as records of non-null string fields."""
    schema = string_record_schema(record_name, namespace, df.columns)
    write_avro(df, path, record_name, namespace, mode, schema)
