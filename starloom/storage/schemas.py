"""Versioned schemas persisted between runs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql.types import StructType

from starloom.storage.locations import Location, format_numbered_name

_REVISION_PREFIX = "revision-"


@dataclass(frozen=True)
class SchemaStore:
    """A file-based store of named schemas. Each change is saved as a new revision, preserving the full history."""

    location: Location

    def load(self, name: str) -> StructType | None:
        """Return the latest revision of a schema, or None if it was never saved."""
        folder = self.location / name
        revision = folder.last_number(_REVISION_PREFIX)
        return (
            None
            if revision is None
            else StructType.fromJson(
                (folder / format_numbered_name(_REVISION_PREFIX, revision)).read_json()
            )
        )

    def save(self, name: str, schema: StructType) -> StructType:
        """Save ``schema`` as a new revision if it differs from the latest one."""
        if self.load(name) != schema:
            folder = self.location / name
            staged_file = folder / f"_staged-{uuid.uuid4().hex}"
            staged_file.write_json(schema.jsonValue())
            staged_file.publish_as(
                folder
                / format_numbered_name(
                    _REVISION_PREFIX, (folder.last_number(_REVISION_PREFIX) or 0) + 1
                )
            )
        return schema
