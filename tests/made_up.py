"""Test data builders. All people, projects, IDs and malformed text in this file are synthetic."""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flawtrail.sources.patch_dumps import ENTRY_MARKER
from flawtrail.sources.schemas import TABLES

START = datetime(2022, 1, 1, tzinfo=UTC)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def strip_timezone(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=None)


def sha(name) -> str:
    return hashlib.sha1(str(name).encode()).hexdigest()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(TABLES[name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_repo(repo_id: int, basename: str | None = None) -> dict:
    return {
        "repo_id": repo_id,
        "clone_url": f"https://forge.example/{repo_id}.git",
        "repo_path": f"/clones/{repo_id}",
        "outfile_basename": basename or f"vul_sightings_{repo_id}",
    }


def change(
    path: str | None, added=(), deleted=(), kind: str = "MODIFY", old: str | None = None
) -> dict:
    def number_lines(texts) -> list[dict]:
        return [
            {"line_no": line_no, "text": text}
            for line_no, text in enumerate(texts, start=1)
        ]

    return {
        "old_path": old if kind in ("ADD", "RENAME") else path,
        "new_path": None if kind == "DELETE" else path,
        "change_type": kind,
        "added": number_lines(added),
        "deleted": number_lines(deleted),
    }


def commit(
    name: str, seq: int, msg: str | None = "Tidy up", *changes: dict, **overrides
) -> dict:
    """Build a commit row with hash ``name``, in repository 1 and dated day ``seq`` unless overridden."""
    identity = {"name": "Ada Vale", "email": "ada@mail.example"}
    return {
        "hash": name,
        "repo_id": 1,
        "commit_seq": seq,
        "msg": msg,
        "author": identity,
        "author_date": day(seq),
        "author_timezone": 0,
        "committer": identity,
        "committer_date": day(seq),
        "committer_timezone": 0,
        "branches": ["main"],
        "in_main_branch": True,
        "merge": False,
        "modifications": list(changes),
        "parents": [],
        "project_name": "kit",
        "project_path": "/clones/kit",
        "exported_at": day(seq),
        **overrides,
    }


def make_ref(kind: str, name: str, commit_hash: str, repo_id: int = 1) -> dict:
    return {"repo_id": repo_id, "ref_type": kind, "ref_name": name, "hash": commit_hash}


def record(
    record_id: int,
    commit_row: dict,
    reference: str | None,
    fpath: str | None = "COMMIT_MSG",
    **overrides,
) -> dict:
    """Build the stored sighting that a previous run would have written for a mention in ``commit_row``."""
    identity_fields = {
        f"{role}_{field}": (commit_row[role] or {}).get(field)
        for role in ("author", "committer")
        for field in ("name", "email")
    }
    return {
        **commit_row,
        **identity_fields,
        "record_id": record_id,
        "file_name": f"vul_sightings_{commit_row['repo_id']}.json",
        "author_date": commit_row["author_date"].isoformat(),
        "committer_date": commit_row["committer_date"]
        .isoformat()
        .replace("+00:00", "Z"),
        "data_source": make_repo(commit_row["repo_id"])["clone_url"],
        "reference": reference,
        "fpath": fpath,
        **overrides,
    }


def module(*references: str | None, **overrides) -> dict:
    return {
        "name": "Widget Overflow",
        "fullname": "exploit/widget",
        "path": "/src/net/io.c",
        "description": "Checks the widget.",
        "disclosure_date": "2021-03-09",
        "mod_time": "2022-01-01 08:07:21 -0500",
        "references": list(references),
        **overrides,
    }


def make_catalog(
    catalog_id: int, fetch_day: float, content: dict | str | None, repo_id: int = 1
) -> dict:
    text = json.dumps(content) if isinstance(content, dict) else content
    return {
        "catalog_id": catalog_id,
        "repo_id": repo_id,
        "fetched_at": day(fetch_day),
        "json_text": text,
    }


def make_log_entry(
    name,
    *lines: str,
    committer: str = "Ada Vale",
    subject: str = "Tidy up",
    on: float = 0,
) -> str:
    timestamp = day(on).isoformat()
    return "\n".join(
        [
            f'{ENTRY_MARKER}{sha(name)},{committer},{timestamp},{timestamp},"{subject}"',
            "",
            *lines,
        ]
    )


def make_patch(path: str, *lines: str) -> str:
    target_header = f"+++ b/{path}" + ("\t" if " " in path else "")
    return "\n".join(
        [
            f"diff --git a/{path} b/{path}",
            f"--- a/{path}",
            target_header,
            "@@ -1,2 +1,2 @@",
            *lines,
        ]
    )


_ID_TEXTS = [
    "CVE-2020-1",
    "cve_2020_1 and again CVE-2020-1",
    "[ 'CVE', '2021-22' ],",
    f"CVE{NO_BREAK_SPACE}: 2021-22",
    "CVE-2020-1CVE-2022-333,BID-3",
    "CVE-2022-333 is VU#12345, zdi-can-9 and OSVDB-7",
    "FORBID-12x",
    "BID-７０MS08-067",
    "BID1, 234",
    "gsd_2021_0000007 EUVD-2025-123456",
    "CNVD-C-2020-12 CNNVD-202012-1",
    "ghsa_289g_75hj_mg9m ICSA-14-035-01A",
    "http://www.securityfocus.com/bid/3 kb.cert.org/vuls/id/9",
    "CVE 2020–5 and CNVD-2020-12345, cwe_0079 CWE-0",
]
_PLAIN_TEXTS = [
    "x = 1",
    "  x = 1",
    "return y",
    "free(z);",
    "// a remark",
    "}",
    "",
    "größe, 長さ\r",
    None,
]
_PATHS = [
    "src/net/io.c",
    "src/a b.c",
    "/rooted/é.c",
    "top.c",
    "db/index.json",
    "dev/db/x",
    "mydb/y",
    "COMMIT_MSG",
]
_PEOPLE = [
    {"name": "Ada Vale", "email": "ada@mail.example"},
    {"name": " ada vale", "email": "ADA@work.example "},
    {"name": "Vale, A.", "email": "ada@work.example"},
    {"name": "Bo Émile", "email": ""},
    {"name": "Bo Émile", "email": "bo@mail.example"},
    {"name": None, "email": "robot@mail.example"},
    {"name": "Solo", "email": None},
    {"name": "", "email": "  "},
    None,
]


def _random_change(rng: random.Random, path: str | None) -> dict | None:
    def sample_lines() -> list:
        return [
            rng.choice(_ID_TEXTS if rng.random() < 0.3 else _PLAIN_TEXTS)
            for _ in range(rng.randrange(4))
        ]

    kind = rng.choice(
        ["ADD", "MODIFY", "MODIFY", "MODIFY", "RENAME", "RENAME", "DELETE"]
    )
    modification = change(
        path,
        sample_lines(),
        sample_lines(),
        kind,
        rng.choice([*_PATHS, None]) if kind == "RENAME" else None,
    )
    for side in ("added", "deleted"):
        modification[side] = rng.choices(
            [
                modification[side],
                None,
                [None, *modification[side], *modification[side]],
            ],
            [8, 1, 1],
        )[0]
    return modification if rng.random() < 0.95 else None


def _random_history(
    rng: random.Random, repo_id: int, num_commits: int, upstream_commits: list[dict]
) -> list[dict]:
    history = [{**row, "repo_id": repo_id} for row in upstream_commits]
    for i in range(num_commits):
        seq = (
            history[-1]["commit_seq"] + rng.choice([0, 1, 1, 1, 5000]) if history else 0
        )
        recent_hashes = [row["hash"] for row in history[-6:] if row["commit_seq"] < seq]
        parents = rng.sample(
            recent_hashes, min(len(recent_hashes), rng.choice([1, 1, 1, 2, 3]))
        )
        authored_at = rng.choices(
            [day(rng.randrange(400) / 2), datetime(1970, 1, 1, tzinfo=UTC)], [30, 1]
        )[0]
        committed_at = authored_at + timedelta(
            hours=rng.choice([0, 0, -5, 720]), microseconds=rng.choice([0, 0, 500_000])
        )
        rare_id_msg = f"Fix CVE-2023-{rng.randrange(40)}"
        changes = [
            _random_change(rng, path)
            for path in rng.sample([*_PATHS, None], rng.randrange(4))
        ]
        history.append(
            commit(
                sha((repo_id, i)),
                seq,
                rng.choice(
                    [
                        rare_id_msg,
                        rare_id_msg,
                        rng.choice(_ID_TEXTS),
                        'Say "BID,\n 5"\r\n\\ ',
                        "Tidy up",
                        "",
                        None,
                    ]
                ),
                repo_id=repo_id,
                parents=parents
                + rng.choices([[], [sha("gone")], [None], parents[:1]], [12, 1, 1, 1])[
                    0
                ],
                modifications=changes if rng.random() < 0.95 else None,
                author=rng.choice(_PEOPLE),
                committer=rng.choice(_PEOPLE),
                author_date=authored_at,
                committer_date=committed_at,
                author_timezone=rng.choice([0, -7200, 28800, None]),
                branches=rng.choice([["main"], ['a,"b"', None], [], None]),
                project_name=f"kit{repo_id % 3}",
                exported_at=max(committed_at, START)
                + timedelta(hours=rng.choice([1, 168, 169, 9000])),
            )
        )
    return history


def _make_edge_case_commits(rng: random.Random) -> list[dict]:
    """Generate non-linear histories with nested forks, a mirror, backports, ``commit_seq`` ties and duplicate rows."""
    upstream = _random_history(rng, 1, 150, [])
    fork = _random_history(rng, 2, 15, upstream[:40])
    fork_of_fork = _random_history(rng, 908, 10, fork[-10:])
    mirror = _random_history(rng, 90817263, 0, upstream)
    unconfigured = _random_history(rng, 5, 20, [])
    backports = [
        {
            **row,
            "repo_id": 5,
            "hash": sha(row["hash"]),
            "parents": [],
            "committer_date": day(300),
        }
        for row in upstream[::9]
    ]
    rows = upstream + fork + fork_of_fork + mirror + unconfigured + backports
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=25)


def _make_edge_case_code_commits(rng: random.Random) -> list[dict]:
    """Generate a non-linear history in which the same few lines are repeatedly added and deleted."""
    rows = _random_history(rng, 600, 60, [])
    for row in rows:
        row["modifications"] = [
            change(
                rng.choice(["a.c", None]),
                *rng.sample([[], ["x", None], ["x", "y", "x"]], 2),
            )
        ]
        row["tags"] = rng.choice(
            [None, [], [None, f"v{row['commit_seq']}.{row['hash']}"]]
        )
    return rows + rows[:5]


def _make_edge_case_refs(rng: random.Random, commits: list[dict]) -> list[dict]:
    refs = [make_ref("branch", "lonely", sha("gone"), 77)]
    tag_names = ["v1.0", "v1.0-rc1", "v2", "v10", "V3", "vNext"]
    tag_names += ["CVE-2020-1", "cve_2021_22", "BID-3", "BID-3 x", "MS08-067"]
    for repo_id in (1, 2, 908, 90817263, 5):
        repo_commits = sorted(
            (row for row in commits if row["repo_id"] == repo_id),
            key=lambda row: row["commit_seq"],
        )
        targets = [row["hash"] for row in repo_commits] + [sha("gone")] * 2
        tags = (
            tag_names
            + [f"CVE-2023-{n}" for n in range(0, 40, 2)]
            + ["last_run"] * (repo_id != 2)
        )
        refs += [make_ref("tag", name, rng.choice(targets), repo_id) for name in tags]
        refs += [
            make_ref("branch", f"topic-{n}", rng.choice(targets), repo_id)
            for n in range(len(repo_commits) // 2)
        ]
        if repo_id != 90817263:
            refs.append(
                make_ref(
                    "head",
                    "HEAD",
                    sha("gone") if repo_id == 5 else repo_commits[-3]["hash"],
                    repo_id,
                )
            )
    return refs


def _make_edge_case_records(rng: random.Random, commits: list[dict]) -> list[dict]:
    overrides = [
        {},
        {},
        {"branches": ["older"]},
        {"author_date": "2021-02-30T00:00:00Z", "data_source": None},
        {"author_date": "2022-01-05T01:02:03.000+05:30", "committer_date": ""},
        {
            "author_date": "2022-01-05 01:02:03",
            "committer_date": None,
            "project_name": None,
        },
        {"hash": None},
        {"hash": sha("gone")},
        {"reference": None},
        {"reference": "cve_2020_1", "fpath": None},
        {"reference": "CNVD-C-2020-12", "fpath": "dev/db/x"},
        {"reference": "VU#1", "fpath": "mydb/y"},
        {"reference": "A--B-c"},
        {"reference": "--"},
    ]
    rows = []
    for i, commit_row in enumerate(
        rng.choices([row for row in commits if "CVE-2023" in (row["msg"] or "")], k=250)
    ):
        stem = f"vul_sightings_{commit_row['repo_id']}"
        file_name = rng.choice(
            [f"{stem}.json"] * 3
            + [f"{stem}_2019.json", f"{stem}.json.bak", "vul_sightings_x.json"]
        )
        base_record = record(
            i - 5,
            commit_row,
            commit_row["msg"].removeprefix("Fix "),
            file_name=file_name,
        )
        rows.append({**base_record, **rng.choice(overrides)})
    return rows


def _make_edge_case_pages() -> list[dict]:
    valid_entries = [
        make_log_entry(
            1,
            make_patch(
                "a b.c", "+CVE-2020-1 cve-2020-1 CVE_2020_1", "+CVE-2020-1", "-BID-4"
            ),
            on=9,
        ),
        make_log_entry(
            2,
            make_patch("x.c", " + OSVDB-7", "+++ b/BID-8"),
            make_patch("CVE-2020-9.c", "+VU#12\r"),
            subject='a, "b"',
        ),
        make_log_entry(
            3,
            make_patch("x.c", f"+quoted {ENTRY_MARKER}CVE-2020-2", "+BID-5"),
            committer="Vale, A.",
            on=20,
        ),
        make_log_entry(
            4,
            "diff --git a/old.c b/x.c",
            "rename from old.c",
            "rename to x.c",
            committer="",
            subject="",
        ),
        make_log_entry(
            5,
            "diff --git a/y.c b/y.c",
            "--- a/y.c",
            "+++ /dev/null",
            "@@ -1 +0,0 @@",
            make_patch("z", "+BID-6"),
        ),
        make_log_entry(
            6,
            f"{NO_BREAK_SPACE}+++  two spaces BID-9{EM_SPACE}",
            "diff --git a/q b/q",
            "+++ b/q",
            "+BID-10",
        ),
    ]
    malformed_entries = [
        "text before the first entry",
        f"{ENTRY_MARKER}{sha(7)},Ada\n" + make_patch("x.c", "+BID-1"),
        f'{ENTRY_MARKER}{sha(8)},Ada,%aI,%cI,"old git"\n' + make_patch("x.c", "+BID-1"),
        f"{ENTRY_MARKER}{sha(9)},Ada,2021-02-30T00:00:00Z,2021-02-03T00:00:00Z\n"
        + make_patch("new.c", "+BID-2"),
        make_log_entry(10, make_patch("crlf.c", "+BID-11")).replace("\n", "\r\n"),
        make_log_entry(11, "+++"),
        f"{ENTRY_MARKER} {EM_SPACE}",
        f"{ENTRY_MARKER}\nheader missing",
    ]
    pages = [
        ("/dumps/kit/", 1, "\n".join(valid_entries[:3])),
        ("/dumps/kit/", 1, "\n".join(valid_entries[:3])),
        ("/dumps/kit/", 7, "\n".join(valid_entries[3:]) + "\n"),
        ("/dumps/kit/", 8, None),
        ("/dumps/kit/", 9, " \n"),
        ("/other/kit", 0, "\n".join(malformed_entries + valid_entries[:2])),
        ("größe", 0, valid_entries[0]),
    ]
    return [dict(zip(("repo_path", "page_no", "log_text"), page)) for page in pages]


def _make_edge_case_catalogs() -> list[dict]:
    base_module = module(
        "CVE-2020-1",
        "cve_2020_1",
        "CWE-079",
        "URL-http://www.securityfocus.com/bid/3",
        None,
        "",
    )
    edge_cases = {
        "spaced": module(
            "cve-2021-22",
            description=f"\n A{NO_BREAK_SPACE}{EM_SPACE}b\t",
            extra={"deep": [1, None]},
        ),
        "nulls": dict.fromkeys(base_module),
        "bare": {"Name": "wrong case", "references": ["CVE-2022-333", "VU#12345"]},
        "dates": module(
            "CVE-2023-3", disclosure_date="2021-02-30", mod_time="", path=None
        ),
        "other dates": module(
            "CVE-2023-3", disclosure_date="2021-3-9", mod_time="2022-01-01T08:07:21Z"
        ),
        "undisclosed": module(
            "CVE-2023-4",
            "CVE-2023-5",
            disclosure_date=None,
            description=None,
            path="COMMIT_MSG",
        ),
        "": module("BID-3", path="//rooted/é.c"),
    }
    duplicate_key_json = f'{{"a": {json.dumps(base_module)}, "b": {{}}, "a": {json.dumps(module("OSVDB-7"))}}}'
    valid_json = json.dumps({"a": base_module})
    malformed = [
        None,
        "",
        "[]",
        "null",
        "<html>",
        valid_json[:-1],
        valid_json[:40],
        valid_json + "x",
        valid_json + valid_json,
        "{'a': {}}",
    ]
    malformed.append(f'{valid_json},"b": {json.dumps(base_module)}')
    year_end = {"mod_time": "2025-12-23 19:00:00 -0500"}
    return [
        make_catalog(
            1,
            7.9,
            {
                "a": base_module,
                "alias": base_module,
                "renamed": {**base_module, "name": "Other"},
                **edge_cases,
            },
        ),
        make_catalog(2, 8, {"a": base_module, **edge_cases}),
        make_catalog(4, 60, {}),
        make_catalog(3, 90, duplicate_key_json),
        make_catalog(
            5, 90, " \n" + json.dumps({"moved": base_module, **edge_cases}) + "\n"
        ),
        make_catalog(6, 30, {"a": base_module}, repo_id=2),
        make_catalog(7, 100, {}, repo_id=2),
        make_catalog(8, 50, {"a": base_module}, repo_id=77),
        make_catalog(
            9,
            1460,
            {
                "a": module("CVE-2020-1", "CVE-2023-9", "CVE-2025-1", **year_end),
                "b": base_module,
            },
            repo_id=78,
        ),
        *(make_catalog(20 + i, 200, text) for i, text in enumerate(malformed)),
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, duplicates, ties and malformed strings."""
    rng = random.Random(seed)
    commits = _make_edge_case_commits(rng)
    scanned = rng.choices([*commits, commit(sha("gone"), 0)], k=200) + [
        commit(sha("gone"), 0)
    ]
    return {
        "repos": [make_repo(repo_id) for repo_id in (1, 2, 908, 90817263, 77)],
        "commits": commits,
        "git_refs": _make_edge_case_refs(rng, commits),
        "scan_ledger": [
            {**row, "scanned_at": rng.choice([day(1), day(2), None])} for row in scanned
        ],
        "stored_sightings": _make_edge_case_records(rng, commits),
        "patch_logs": _make_edge_case_pages(),
        "module_catalogs": _make_edge_case_catalogs(),
        "commit_labels": [
            {
                **row,
                "is_security_fix": rng.choice([True, False, None]),
                "labelled_at": day(rng.randrange(3)),
            }
            for row in rng.choices(commits, k=300)
        ],
        "code_commits": _make_edge_case_code_commits(rng),
    }
