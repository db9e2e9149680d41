"""Cuts long lineages at the shared folder the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from markflow.session import work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` as a table written below ``spark.checkpoint.dir`` and read again.

    What came before is computed once, and a lost executor does not bring it
    back. The tables lie under ``stages/`` for the folder's owner to expire.
    """
    path = f"{work_dir(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
