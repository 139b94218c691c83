"""JDBC helpers that need no database: options of a partitioned read, NOT NULL schema."""

from specweave.schema import WIDE_CONTRACT
from specweave.sinks.jdbc import contract_schema
from specweave.sources.jdbc import jdbc_options


def test_partitioned_read_options():
    opts = jdbc_options("jdbc:postgresql://db/cat", "motorcycles", "load_id", 1, 1000, 16)
    assert opts["partitionColumn"] == "load_id" and opts["numPartitions"] == "16"
    assert (opts["lowerBound"], opts["upperBound"]) == ("1", "1000")
    assert jdbc_options("u", "t", "c", 0, 1, 0)["numPartitions"] == "1"


def test_required_columns_become_not_null():
    schema = contract_schema(WIDE_CONTRACT)
    flags = {f.name: f.nullable for f in schema.fields}
    assert [c for c, nullable in flags.items() if not nullable] == ["make", "model", "year", "type"]
    assert len(schema.fields) == 43
