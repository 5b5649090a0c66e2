"""Catalog tables and storage layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "curated")
STORAGE_MODES = ("local", "s3")


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")


def replace_table(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Recreate ``namespace.table`` with exactly the rows of ``df``."""
    name = f"{namespace}.{table}"
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def storage_root(mode: str, location: str) -> str:
    """The root of the layers for a storage mode.

    ``local`` takes any local path or ``file://`` URI; ``s3`` requires an
    ``s3a://`` URI. Other modes are rejected.
    """
    if mode == "local":
        return location.rstrip("/")
    if mode == "s3":
        if not location.startswith("s3a://"):
            raise ValueError(f"storage mode 's3' needs an s3a:// location, got {location!r}")
        return location.rstrip("/")
    raise ValueError(f"unknown storage mode {mode!r}; expected one of {STORAGE_MODES}")


def layer_path(root: str, layer: str, name: str | None = None) -> str:
    """``root/layer[/name]`` for a known layer; other layer names fail."""
    if layer not in LAYERS:
        raise ValueError(f"unknown storage layer {layer!r}; expected one of {LAYERS}")
    base = f"{root.rstrip('/')}/{layer}"
    return f"{base}/{name}" if name else base


def write_layer(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write ``df`` as dataset ``name`` of ``layer`` (Parquet), replacing it."""
    path = layer_path(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, name))
