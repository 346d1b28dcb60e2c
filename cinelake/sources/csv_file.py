"""One CSV file in a fixed order, written by many tasks.

Records are numbered by a distributed sort. Each task writes one stretch of them, and the stretches are joined into the
file: by the file system itself where it can (HDFS), else by copying them one after the other in small blocks. The file
appears under its name when it is complete, in place of an earlier one.

Fields are quoted only if they hold a comma, a double quote or a line break. NULL and NaN are empty. A double has the
fewest digits that read back as the same value: 7.0, 12345678.9, 1e-05, 1.5e+16.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinelake.operators.joins import with_positions
from cinelake.session import list_names, write_text

BLOCK = 1 << 22


@F.pandas_udf(StringType())
def shortest_digits(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def field(name: str | Column, kind: str = "string") -> Column:
    """A value as it stands in a record."""
    value = F.col(name) if isinstance(name, str) else name
    text = shortest_digits(value.cast("double")) if kind in ("double", "float") else value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\n\r]'), quoted).otherwise(text), F.lit(""))


def csv_records(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``position`` and text of every record: the header at 0, then ``rows`` in a total ``order``."""
    records = rows.select("*", F.concat_ws(",", *[field(c, kind) for c, kind in rows.dtypes]).alias("_record"))
    numbered = with_positions(records, list(order), "_position").select(F.col("_position").cast("long").alias("position"), F.col("_record").alias("record"))
    names = F.concat_ws(",", *[field(F.lit(c)) for c in rows.columns])
    return rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("position"), names.alias("record")).union(numbered)


def write_csv_file(records: DataFrame, path: str) -> None:
    """Write ``records`` (``position``, ``record``) to the file ``path``, each ended by a line feed."""
    spark = records.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    draft = f"{path}.{uuid.uuid4().hex}"
    records.repartitionByRange("position").sortWithinPartitions("position").select("record").write.text(f"{draft}.parts")
    write_text(spark, draft, "")
    target, final = jvm.org.apache.hadoop.fs.Path(draft), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    parts = [jvm.org.apache.hadoop.fs.Path(f"{draft}.parts/{name}") for name in sorted(list_names(spark, f"{draft}.parts")) if name.startswith("part-")]
    if fs.getScheme() == "hdfs":
        sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = part
        fs.concat(target, sources)
    else:
        out = fs.create(target, True)
        for part in parts:
            source = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, BLOCK, False)
            source.close()
        out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(target, final, options)
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{draft}.parts"), True)
