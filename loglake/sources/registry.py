"""The schema registry, read as a table of registered writer schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loglake.sources.tables import control_table, read_table


@dataclass(frozen=True)
class SchemaRegistry:
    """Writer schemas by (topic, schema id), and the latest schema of each topic.

    A topic's latest schema is its highest version.  Lookups are by topic and id
    together: an id registered under another topic does not resolve.
    """

    by_id: dict[tuple[str, int], str] = field(default_factory=dict)
    versions: dict[tuple[str, int], int] = field(default_factory=dict)
    latest: dict[str, tuple[int, str]] = field(default_factory=dict)

    def schema(self, topic: str, schema_id: int) -> str | None:
        return self.by_id.get((topic, schema_id))

    def registered(self, topic: str, schema_id: int, schema_json: str) -> SchemaRegistry:
        """A registry that also holds a new, then latest, schema of a topic."""
        version = 1 + max([v for (owner, _), v in self.versions.items() if owner == topic], default=0)
        return SchemaRegistry(self.by_id | {(topic, schema_id): schema_json}, self.versions | {(topic, schema_id): version},
                              self.latest | {topic: (schema_id, schema_json)})

    def latest_for(self, topic: str) -> tuple[int, str] | None:
        return self.latest.get(topic)


def registry_from_rows(rows) -> SchemaRegistry:
    by_id, versions, latest, best = {}, {}, {}, {}
    for r in rows:
        key = (r["topic"], int(r["schema_id"]))
        by_id[key] = r["schema_json"]
        versions[key] = int(r["version"])
        if r["topic"] not in best or r["version"] > best[r["topic"]]:
            best[r["topic"]] = r["version"]
            latest[r["topic"]] = (int(r["schema_id"]), r["schema_json"])
    return SchemaRegistry(by_id, versions, latest)


def schema_versions_frame(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schema_versions")


def load_registry(spark: SparkSession, root: str) -> SchemaRegistry:
    """Collect the registry; it is small control data (one row per registered schema)."""
    return registry_from_rows(control_table(spark, root, "schema_versions"))
