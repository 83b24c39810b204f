"""Row-by-row replays of the ordered batch jobs, written plainly in Python for small test tables."""

from __future__ import annotations

import re

import pandas as pd

_TAG = re.compile(r"(?s)<!--.*?-->|</?[A-Za-z][^<>]*>")
FRAGMENTS = ("'--", "; DROP", "UNION SELECT", "1=1")
EDITORS = {"Admin", "SHO", "Inspector"}
STATUSES = {"Open", "Closed", "Under Investigation"}


def sanitize(text, limit):
    if text is None or (isinstance(text, float) and pd.isna(text)) or text == "":
        return ""
    s = _TAG.sub("", text).replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    s = s[:limit]
    for f in FRAGMENTS:
        s = s.replace(f, "")
    return s.strip()


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def replay_case_changes(cases: pd.DataFrame, details: pd.DataFrame, changes: pd.DataFrame, users: pd.DataFrame):
    roles = dict(zip(users.u_id, users.role))
    state = {int(r.case_id): r._asdict() for r in cases.itertuples(index=False)}
    det = {int(r.detail_id): r._asdict() for r in details.itertuples(index=False)}
    ch = changes.drop_duplicates("change_id").sort_values(["changed_at", "change_id"])
    next_id = int(cases.case_id.max())
    for c in ch.itertuples(index=False):
        role = roles.get(c.acting_user_id)
        cid = None if pd.isna(c.case_id) else int(c.case_id)
        if c.op == "add":
            title = sanitize(_none(c.case_title) or "Untitled", 100)
            area = sanitize(_none(c.area) or "", 50)
            if role in EDITORS and title and area:
                next_id += 1
                state[next_id] = dict(case_id=next_id, case_title=title,
                                      crime_type=sanitize(_none(c.crime_type) or "Unknown", 50), area=area,
                                      status="Open", sho_id=c.acting_user_id,
                                      investigator_name=sanitize(_none(c.investigator_name) or "Unknown", 100),
                                      created_at=c.changed_at)
        elif c.op == "update":
            status = _none(c.status) or "Open"
            if role in EDITORS and status in STATUSES and cid in state:
                state[cid]["status"] = status
                state[cid]["investigator_name"] = sanitize(_none(c.investigator_name) or "", 100)
        elif c.op == "delete":
            if role == "Admin" and cid in state:
                del state[cid]
                det = {k: v for k, v in det.items() if v["case_id"] != cid}
        elif c.op == "save_details":
            if role in EDITORS:
                det = {k: v for k, v in det.items() if _none(v["case_id"]) != cid}
                det[("new", c.change_id)] = dict(case_id=cid, full_story=sanitize(_none(c.full_story), 2000))
    return pd.DataFrame(list(state.values())), det


def replay_account_requests(users: pd.DataFrame, requests: pd.DataFrame):
    state = {int(r.u_id): r._asdict() for r in users.itertuples(index=False)}
    next_id = int(users.u_id.max())
    for r in requests.sort_values(["requested_at", "req_id"]).itertuples(index=False):
        actor = state.get(r.acting_user_id)
        if actor is None or actor["role"] != "Admin":
            continue
        tgt = None if pd.isna(r.target_u_id) else int(r.target_u_id)
        if r.op == "add":
            name = sanitize(_none(r.username), 50)
            role = _none(r.role) or "Inspector"
            if name and role in {"Admin", "SHO", "Inspector", "User"} and all(
                    u["username"] != name for u in state.values()):
                next_id += 1
                state[next_id] = dict(u_id=next_id, username=name, role=role,
                                      assigned_area=sanitize(_none(r.assigned_area), 50), login_attempts=0,
                                      locked_until=None, last_login=None, created_at=r.requested_at)
        elif r.op == "delete":
            if tgt in state and tgt != r.acting_user_id:
                del state[tgt]
        elif r.op == "unlock":
            if tgt in state:
                state[tgt]["login_attempts"] = 0
                state[tgt]["locked_until"] = None
    return pd.DataFrame(list(state.values()))
