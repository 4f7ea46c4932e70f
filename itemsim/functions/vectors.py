"""Feature vectors as plain Spark structs.

A vector is ``struct<type:tinyint, size:int, indices:array<int>,
values:array<double>>`` - the layout of MLlib's vector type (type 0 sparse,
1 dense) - so it is built, stored and read entirely by SQL expressions.
MLlib vector columns are converted with :func:`as_struct` and back with
:func:`to_ml`.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_STRUCT = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def sparse(size, indices: Column, values: Column) -> Column:
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).cast("int").alias("size") if not isinstance(size, Column) else size.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def dense(values: Column) -> Column:
    return F.struct(
        F.lit(1).cast("tinyint").alias("type"),
        F.size(values).cast("int").alias("size"),
        F.lit(None).cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def as_struct(df: DataFrame, name: str = "features") -> DataFrame:
    """The column as a vector struct, whether it holds MLlib vectors or structs."""
    if isinstance(df.schema[name].dataType, VectorUDT):
        return df.withColumn(name, F.unwrap_udt(name).cast(VECTOR_STRUCT))
    return df


def to_array(vec: Column) -> Column:
    """A dense ``array<double>`` with every slot of the vector.

    Built in one pass over the non-zeros (sorted, as in any sparse vector):
    each contributes the zeros of the gap before it and its value, and zeros
    fill the tail. No per-slot lookup, so a row costs size + non-zeros.
    """
    idx = vec.getField("indices")
    val = vec.getField("values")
    size = vec.getField("size")
    zero = F.lit(0.0)

    def piece(v, k):
        prev = F.when(k == 0, F.lit(-1)).otherwise(F.element_at(idx, k))
        gap = F.element_at(idx, k + 1) - prev - 1
        return F.concat(F.array_repeat(zero, gap), F.array(v))

    body = F.flatten(F.transform(val, piece))
    last = F.coalesce(F.try_element_at(idx, F.lit(-1)), F.lit(-1))
    sparse_arr = F.concat(body, F.array_repeat(zero, size - last - 1))
    return F.when(vec.getField("type") == 1, val).otherwise(sparse_arr)


def to_ml(vec: Column) -> Column:
    """An MLlib dense vector, for estimators that need one (clustering)."""
    return array_to_vector(to_array(vec))
