"""Key and referential integrity checks on the raw sources, whose extracts share no snapshot."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import (
    ForeignKey,
    KeyConstraint,
    build_key_report,
    build_orphan_report,
)
from starloom.sources.care import CARE_TABLES
from starloom.sources.declared import Source, Sources
from starloom.sources.sales import SALES_TABLES

SOURCE_KEYS = (
    KeyConstraint("salesorderheader", ["salesorderid"]),
    KeyConstraint("salesorderdetail", ["salesorderdetailid"]),
    KeyConstraint("specialofferproduct", ["specialofferid", "productid"]),
    KeyConstraint("businessentityaddress", ["businessentityid", "addressid"]),
    KeyConstraint("atencion", ["codigo_servicio"]),
    KeyConstraint("afiliado", ["numero_identificacion"]),
    KeyConstraint("afiliado", ["tipo_usuario"], unique=False),
)

SOURCE_FOREIGN_KEYS = (
    ForeignKey("salesorderdetail", "salesorderid", "salesorderheader", "salesorderid"),
    ForeignKey("salesorderdetail", "productid", "product", "productid"),
    ForeignKey("salesorderheader", "customerid", "customer", "customerid"),
    ForeignKey("businessentityaddress", "addressid", "address", "addressid"),
    ForeignKey("atencion", "id_usuario", "afiliado", "numero_identificacion"),
    ForeignKey("atencion", "id_medico", "medico", "cedula"),
    ForeignKey("atencion", "servicio_pos", "servicio", "id_servicio_pos"),
)


def check_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls and duplicates in each primary key and required column of the sources."""
    return build_key_report(
        Sources(spark, SALES_TABLES + CARE_TABLES, source), SOURCE_KEYS
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Report orphaned foreign key values in the sources and the rows they affect."""
    return build_orphan_report(
        Sources(spark, SALES_TABLES + CARE_TABLES, source), SOURCE_FOREIGN_KEYS
    )
