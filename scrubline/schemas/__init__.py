"""The published JSON Schemas that criterion lines may declare, with one file per version."""

import json
from importlib.resources import files


def load_published_schemas() -> dict[str, dict]:
    """Load this package's schemas, keyed by the Iglu URI built from each schema's ``self``."""
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".json"))
    schemas = (json.loads(path.read_text(encoding="utf-8")) for path in paths)
    uri_template = "iglu:{vendor}/{name}/{format}/{version}"
    return {uri_template.format_map(schema["self"]): schema for schema in schemas}
