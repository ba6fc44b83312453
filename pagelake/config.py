"""Entity configuration and the constants that shape names and URLs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Base of the card API; page requests are <base>/<resource>?page=<n>,
# image requests <base>/<resource>/<id>/image.
API_BASE_URL = "https://cards-api.example/v2"

# Public URL prefix of the object store that holds the lake.
STORAGE_BASE_URL = "https://storage.example/lake/"

# A snapshot date inside an object name: four, two and two ASCII digits.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Folder, below an entity prefix, that holds the images of its records.
IMAGE_FOLDER = "imagens"

# Item fields the API documents for each resource, in the order it sends
# them. The types are the widened types of their JSON values.
ITEM_FIELDS: dict[str, list[tuple[str, str]]] = {
    "clubs": [("id", "bigint"), ("name", "string"), ("league", "bigint"), ("founded", "bigint")],
    "leagues": [("id", "bigint"), ("name", "string"), ("nation", "bigint"), ("gender", "string")],
    "nations": [("id", "bigint"), ("name", "string")],
    "players": [
        ("id", "bigint"),
        ("name", "string"),
        ("firstName", "string"),
        ("lastName", "string"),
        ("commonName", "string"),
        ("club", "bigint"),
        ("league", "bigint"),
        ("nation", "bigint"),
        ("position", "string"),
        ("age", "bigint"),
        ("foot", "string"),
        ("rarity", "string"),
        ("rating", "double"),
        ("stats", "struct<pace:bigint,passing:bigint,shooting:bigint>"),
    ],
}

# Item fields that hold the id of a record of another entity.
REFERENCES = {"club": "clubs", "league": "leagues", "nation": "nations"}


@dataclass(frozen=True)
class EntitySpec:
    """How one API collection is fetched, landed and turned into a table."""

    entity: str
    resource: str
    prefix: str
    file_stem: str
    items_per_page: int = 20
    fetch_assets: bool = True
    build_bronze: bool = True
    key_field: str = "id"
    fields: tuple[tuple[str, str], ...] = field(default=())

    @property
    def item_fields(self) -> list[tuple[str, str]]:
        """Item fields as (name, Spark type); the key alone when none are known."""
        if self.fields:
            return list(self.fields)
        return list(ITEM_FIELDS.get(self.entity, [(self.key_field, "bigint"), ("name", "string")]))

    @property
    def compared_fields(self) -> list[str]:
        """Fields whose change makes a new version of a record."""
        return [name for name, _ in self.item_fields if name != self.key_field]

    def snapshot_name(self, host_date: str) -> str:
        return f"{self.file_stem}/raw/{self.file_stem}_{host_date}.json"

    def image_path(self, record_id: int) -> str:
        return f"{self.file_stem}/{IMAGE_FOLDER}/{record_id}.jpg"


def specs_from_table(specs: DataFrame) -> dict[str, EntitySpec]:
    """Read the entity configuration table (a handful of rows) into specs."""
    out: dict[str, EntitySpec] = {}
    for row in specs.collect():
        out[row["entity"]] = EntitySpec(
            entity=row["entity"],
            resource=row["resource"],
            prefix=row["prefix"],
            file_stem=row["file_stem"],
            items_per_page=int(row["items_per_page"]),
            fetch_assets=bool(row["fetch_assets"]),
            build_bronze=bool(row["build_bronze"]),
            key_field=row["key_field"],
        )
    return out


def load_specs(spark: SparkSession, path: str) -> dict[str, EntitySpec]:
    return specs_from_table(spark.read.parquet(path))


def spec_for(specs: dict[str, EntitySpec], entity: str) -> EntitySpec:
    try:
        return specs[entity]
    except KeyError:
        raise ValueError(f"unknown entity {entity!r}; configured: {sorted(specs)}") from None
