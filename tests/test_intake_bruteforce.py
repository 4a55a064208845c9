"""Intake queries against a row-by-row Python reading of the same rules.

The Python side parses every JSON text with the json module, walks the
answers in (fetched_at, response_id) order keeping sets of seen ids and
e-mails, and judges submissions one by one.  Both sides run over whole
tables of the test data.
"""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pyarrow.parquet as pq
import pytest

from recruitflow.plans import intake
from tests.compare import rows, same_rows, spark_rows
from tests.conftest import tables

SETS = ["sf0.01", "odd"]
UUID = re.compile(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}"
                  r"-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
LIMITS = {"full_name": 100, "gender": 10, "email": 100, "phone": 50, "city": 100,
          "country": 100, "nationality": 10}
CANDIDATE = ["id", "full_name", "gender", "age", "email", "phone", "city", "country",
             "nationality", "picture_url", "registered_at"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _walk(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def _text(value):
    """A JSON leaf read as text: strings as they are, numbers as written."""
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return value if isinstance(value, str) else json.dumps(value)


def _int_text(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    number = int(text)
    return number if -2**31 <= number < 2**31 else None


def _timestamp(text):
    if text is None:
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return _naive(parsed) if parsed.tzinfo else parsed


def _json_int(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -2**31 <= value < 2**31 else None


def _json_str(value):
    return value if isinstance(value, str) else None


def _flat(answer):
    body = _object(answer["body"]) if answer["status_code"] == 200 else None
    results = body.get("results") if body else None
    if not isinstance(results, list) or not results:
        return None
    first = results[0]
    first_name, last_name = _text(_walk(first, "name", "first")), _text(_walk(first, "name", "last"))
    return {
        "id": _text(_walk(first, "login", "uuid")),
        "full_name": None if first_name is None or last_name is None
        else f"{first_name} {last_name}",
        "gender": _text(_walk(first, "gender")),
        "age_text": _text(_walk(first, "dob", "age")),
        "email": _text(_walk(first, "email")),
        "phone": _text(_walk(first, "phone")),
        "city": _text(_walk(first, "location", "city")),
        "country": _text(_walk(first, "location", "country")),
        "nationality": _text(_walk(first, "nat")),
        "picture_url": _text(_walk(first, "picture", "large")),
        "registered_text": _text(_walk(first, "registered", "date")),
    }


def _candidate_row(flat, normalize):
    key = flat["id"].replace("-", "").lower() if normalize else None
    out = dict(flat, age=_int_text(flat["age_text"]),
               registered_at=_timestamp(flat["registered_text"]))
    if normalize:
        out["id"] = f"{key[:8]}-{key[8:12]}-{key[12:16]}-{key[16:20]}-{key[20:]}"
    return tuple(out[c] for c in CANDIDATE)


def candidate_intake_by_hand(folder):
    answers = sorted(_table(folder, "profile_responses"),
                     key=lambda a: (_naive(a["fetched_at"]), a["response_id"]))
    store = _table(folder, "candidate")
    stored_ids = {c["id"].replace("-", "").lower() for c in store}
    stored_emails = {c["email"] for c in store if c["email"] is not None}
    seen_ids, seen_emails = set(), set()
    accepted, rejected = [], []
    for answer in answers:
        flat = _flat(answer)
        if flat is None:
            rejected.append((answer["response_id"], "unusable"))
            continue
        if flat["id"] is None or not UUID.fullmatch(flat["id"]):
            rejected.append((answer["response_id"], "bad_id"))
            continue
        if any(flat[c] is not None and len(flat[c]) > n for c, n in LIMITS.items()):
            rejected.append((answer["response_id"], "too_long"))
            continue
        if ((flat["age_text"] is not None and _int_text(flat["age_text"]) is None)
                or (flat["registered_text"] is not None
                    and _timestamp(flat["registered_text"]) is None)):
            rejected.append((answer["response_id"], "bad_value"))
            continue
        key, email = flat["id"].replace("-", "").lower(), flat["email"]
        if key in stored_ids or key in seen_ids:
            rejected.append((answer["response_id"], "duplicate_id"))
        elif email is not None and (email in stored_emails or email in seen_emails):
            rejected.append((answer["response_id"], "duplicate_email"))
        else:
            accepted.append(_candidate_row(flat, normalize=True))
        seen_ids.add(key)
        if email is not None:
            seen_emails.add(email)
    return accepted, rejected


def application_intake_by_hand(folder, now):
    candidates = {c["id"].lower(): c["id"] for c in _table(folder, "candidate")}
    positions = {p["id"]: p["name"] for p in _table(folder, "job_positions")}
    by_seq = {}
    for row in _table(folder, "submissions"):
        by_seq.setdefault(row["seq"], row)
    accepted, rejected = [], []
    for seq, row in by_seq.items():
        message = _object(row["value"])
        if message is None:
            rejected.append((seq, "malformed"))
            continue
        message_id = _json_str(message.get("id"))
        stored = candidates.get(message_id.lower()) if message_id is not None else None
        if stored is None:
            rejected.append((seq, "unknown_candidate"))
            continue
        position = row["position_id"]
        if position is not None and position not in positions:
            rejected.append((seq, "unknown_position"))
            continue
        age, years = _json_int(message.get("age")), row["experience_years"]
        score = None
        if age is not None and years is not None:
            raw = 8 * years + (10 if 25 <= age <= 35 else 0) + (row["noise"] or 0)
            score = min(max(raw, 30), 100)
        accepted.append((seq + 1, stored, position, positions.get(position), "submitted", score,
                         years, _naive(row["submitted_at"]) or now))
    return accepted, rejected


@pytest.mark.parametrize("data_set", SETS)
def test_candidate_intake_by_hand(spark, data_set):
    folder = tables(data_set)
    accepted, rejected = candidate_intake_by_hand(folder)
    assert same_rows(spark_rows(intake.candidate_intake(spark, folder)),
                     rows(pd.DataFrame(accepted, dtype=object))) is None
    assert same_rows(spark_rows(intake.candidate_intake_rejects(spark, folder)),
                     rows(pd.DataFrame(rejected, dtype=object))) is None


@pytest.mark.parametrize("data_set", SETS)
def test_candidate_outputs_cover_every_answer_once(spark, data_set):
    folder = tables(data_set)
    accepted = intake.candidate_intake(spark, folder).count()
    rejected = intake.candidate_intake_rejects(spark, folder)
    answers = len(_table(folder, "profile_responses"))
    assert accepted + rejected.count() == answers
    assert rejected.select("response_id").distinct().count() == rejected.count()


@pytest.mark.parametrize("data_set", SETS)
def test_application_intake_by_hand(spark, data_set):
    folder = tables(data_set)
    now = datetime(2024, 7, 1, 12, 0, 0)
    accepted, rejected = application_intake_by_hand(folder, now)
    assert same_rows(spark_rows(intake.application_intake(spark, folder, now)),
                     rows(pd.DataFrame(accepted, dtype=object))) is None
    assert same_rows(spark_rows(intake.application_intake_rejects(spark, folder, now)),
                     rows(pd.DataFrame(rejected, dtype=object))) is None


@pytest.mark.parametrize("data_set", SETS)
def test_flatten_profiles_by_hand(spark, data_set):
    folder = tables(data_set)
    expected = []
    for answer in _table(folder, "profile_responses"):
        flat = _flat(answer)
        if flat is not None:
            expected.append((answer["response_id"], *_candidate_row(flat, normalize=False)))
    assert same_rows(spark_rows(intake.flatten_profiles(spark, folder)),
                     rows(pd.DataFrame(expected, dtype=object))) is None


@pytest.mark.parametrize("data_set", SETS)
def test_build_applications_by_hand(spark, data_set):
    folder = tables(data_set)
    positions = {p["id"]: p["name"] for p in _table(folder, "job_positions")}
    by_seq = {}
    for row in _table(folder, "submissions"):
        by_seq.setdefault(row["seq"], row)
    expected = []
    for seq, row in by_seq.items():
        message = _object(row["value"])
        if message is None:
            continue
        text = {c: _json_str(message.get(c)) for c in CANDIDATE}
        age, years = _json_int(message.get("age")), row["experience_years"]
        score = None
        if age is not None and years is not None:
            score = min(max(8 * years + (10 if 25 <= age <= 35 else 0) + (row["noise"] or 0),
                            30), 100)
        expected.append((seq + 1, text["id"], text["id"], text["full_name"], text["gender"], age,
                         text["email"], text["phone"], text["city"], text["country"],
                         text["nationality"], text["picture_url"],
                         _timestamp(text["registered_at"]), row["position_id"],
                         positions.get(row["position_id"]), "submitted", score, years,
                         _naive(row["submitted_at"])))
    assert same_rows(spark_rows(intake.build_applications(spark, folder)),
                     rows(pd.DataFrame(expected, dtype=object))) is None


def _broken_rules(flat):
    broken = []
    if flat["id"] is None:
        broken.append(("id", "null"))
    elif not UUID.fullmatch(flat["id"]):
        broken.append(("id", "format"))
    for column, limit in LIMITS.items():
        if flat[column] is not None and len(flat[column]) > limit:
            broken.append((column, "length"))
    if flat["age_text"] is not None and _int_text(flat["age_text"]) is None:
        broken.append(("age", "type"))
    if flat["registered_text"] is not None and _timestamp(flat["registered_text"]) is None:
        broken.append(("registered_at", "type"))
    return broken


@pytest.mark.parametrize("data_set", SETS)
def test_check_candidate_domains_by_hand(spark, data_set):
    folder = tables(data_set)
    expected = []
    for answer in _table(folder, "profile_responses"):
        flat = _flat(answer)
        if flat is not None:
            expected += [(answer["response_id"], c, r) for c, r in _broken_rules(flat)]
    assert same_rows(spark_rows(intake.check_candidate_domains(spark, folder)),
                     rows(pd.DataFrame(expected, dtype=object))) is None


@pytest.mark.parametrize("data_set", SETS)
def test_check_candidate_uniqueness_by_hand(spark, data_set):
    folder = tables(data_set)
    store = _table(folder, "candidate")
    stored_ids = {c["id"].replace("-", "").lower() for c in store}
    stored_emails = {c["email"] for c in store if c["email"] is not None}
    seen_ids, seen_emails, expected = set(), set(), []
    answers = sorted(_table(folder, "profile_responses"),
                     key=lambda a: (_naive(a["fetched_at"]), a["response_id"]))
    for answer in answers:
        flat = _flat(answer)
        if flat is None or _broken_rules(flat):
            continue
        key, email = flat["id"].replace("-", "").lower(), flat["email"]
        if key in stored_ids:
            expected.append((answer["response_id"], "id", "store"))
        elif key in seen_ids:
            expected.append((answer["response_id"], "id", "input"))
        if email is not None and email in stored_emails:
            expected.append((answer["response_id"], "email", "store"))
        elif email is not None and email in seen_emails:
            expected.append((answer["response_id"], "email", "input"))
        seen_ids.add(key)
        if email is not None:
            seen_emails.add(email)
    assert same_rows(spark_rows(intake.check_candidate_uniqueness(spark, folder)),
                     rows(pd.DataFrame(expected, dtype=object))) is None
