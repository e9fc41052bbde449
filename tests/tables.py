"""Write tiny shop tables (declared schemas, missing columns null) for job tests."""

from __future__ import annotations

import os
import tempfile

from basketlab.sources.tables import SCHEMAS, TABLE_NAMES


def write_tables(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each table as ``<folder>/<name>.parquet``; absent tables are written empty."""
    folder = folder or tempfile.mkdtemp(prefix="basketlab-tables-")
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
