"""Conform a table to the schema defined by a governance contract."""

from dataclasses import dataclass

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from earshot.functions.text import is_full_match

# Maps contract type names to Spark types. Unrecognized names default to string.
CONTRACT_TYPES = {
    "string": "string",
    "int": "bigint",
    "float": "double",
    "bool": "boolean",
}


@dataclass(frozen=True)
class Contract:
    table: str
    columns: dict[str, str]

    @classmethod
    def from_yaml(cls, text: str) -> "Contract":
        """Parse a YAML document with a ``table`` name and a list of ``columns``, each with a ``name`` and a ``type``."""
        document = yaml.safe_load(text)
        if (
            not isinstance(document, dict)
            or not document.get("table")
            or not document.get("columns")
        ):
            raise ValueError(
                "A governance contract needs a table name and a list of columns"
            )
        columns = {
            str(column["name"]): CONTRACT_TYPES.get(
                str(column.get("type")).lower(), "string"
            )
            for column in document["columns"]
        }
        return cls(document["table"], columns)


def conform_to_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Select and cast the contract's columns, in contract order. Missing columns and failed casts become null."""
    source_types = {field.name: field.dataType for field in df.schema}
    output_columns = (
        _cast_to_contract_type(name, source_types.get(name), target_type).alias(name)
        for name, target_type in contract.columns.items()
    )
    return df.select(*output_columns)


def _cast_to_contract_type(
    name: str, source_type: DataType | None, target_type: str
) -> Column:
    if source_type is None or (
        target_type != "string"
        and not isinstance(source_type, StringType | NumericType | BooleanType)
    ):
        return lit(None).cast(target_type)
    value = col(f"`{name}`")
    if target_type == "bigint" and isinstance(source_type, StringType):
        value = when(is_full_match(value, "[+-]?[0-9]+"), value)
    return value.try_cast(target_type)
