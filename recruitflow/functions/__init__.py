"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage codegen
with no Python in the row path.
"""

from recruitflow.functions.bands import experience_band, score_band
from recruitflow.functions.ids import is_uuid_text, normalize_uuid, uuid_match_key
from recruitflow.functions.json import decode_object, is_json_object
from recruitflow.functions.scoring import application_score
from recruitflow.functions.text import integer_text, parse_utc_timestamp

__all__ = [
    "application_score", "decode_object", "experience_band", "integer_text",
    "is_json_object", "is_uuid_text", "normalize_uuid",
    "parse_utc_timestamp", "score_band", "uuid_match_key",
]
