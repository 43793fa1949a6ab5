"""Small edge-case tables with ties, duplicates, nulls, unusual names and one hot key each.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
import random

from tests.support import timestamp_at

MIB = 2**20

NAMES = [
    "a.pdf",
    "A.PDF",
    ".env",
    "_x.tmp",
    "no-dot",
    "dot.",
    "a.tar.GZ",
    "late.pdf\n",
    "two\nlines.txt",
    "plot[1].pdf",
    "odd.{tmp,bak}",
    "back\\slash",
    "café.pdf",
    "café.pdf",
    "～.txt",
    "\U0001f4c1.txt",
    "x" * 1100,
]
SIZES = [0, 1, 1280, 8 * MIB - 1, 8 * MIB, 8 * MIB + 1, 90 * 2**30]
SESSIONS = [f"{index:012x}" for index in range(8)]
KEYS = [f"p/{name}" for name in NAMES]


def build() -> dict[str, list]:
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    ledger, uploads = _random_ledger_and_uploads(rng)
    return {
        "upload_jobs": _make_jobs(),
        "fs_entries": _make_fs_entries(rng),
        "file_bodies": _make_file_bodies(),
        "bucket_objects": _with_duplicates(rng, _make_bucket_objects(rng)),
        "upload_sessions": _make_sessions(),
        "session_files": ledger,
        "open_uploads": uploads,
        "transfer_results": _with_duplicates(rng, _random_results(rng)),
        "progress_samples": _with_duplicates(rng, _random_samples(rng)),
        "link_probes": _with_duplicates(rng, _random_probes(rng)),
        "audit_lines": _with_duplicates(rng, _random_log_lines(rng)),
        "checkpoint_files": _random_checkpoints(rng),
    }


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 0.4 else rng.choice(values)


def _make_jobs() -> list:
    return [
        (
            1,
            "",
            "main",
            "p",
            ["/m/a", "/m/b"],
            True,
            None,
            ["*.tmp", "_*"],
            None,
            None,
            True,
        ),
        (2, "fast", "main", "/p", ["/m/b", "/m/a", "/m/a"], False, [], [], 0, 0, False),
        (
            3,
            "fast",
            "side",
            "p/",
            ["/m"],
            True,
            ["*.[pP][dD][fF]", "?.txt"],
            ["*[[]?]*"],
            5,
            2,
            True,
        ),
        (
            4,
            "dead",
            "side",
            None,
            ["/m/a/a.pdf", "/m/b/a.pdf"],
            False,
            None,
            None,
            8,
            9,
            True,
        ),
        (
            5,
            "unprobed",
            "main",
            "",
            ["/m/a-old", "/m/gone"],
            True,
            None,
            ["*.{tmp,bak}"],
            8,
            1,
            True,
        ),
        (
            6,
            "",
            "main",
            "%",
            ["/m/a", "/m/loop-1"],
            True,
            ["*.none"],
            None,
            8,
            4,
            False,
        ),
        (7, "", "empty", "p", [], True, None, None, 8, 4, False),
    ]


def _make_fs_entries(rng: random.Random) -> list:
    directories = ["/m/a", "/m/a/v1.2", "/m/a/v1.2/deep", "/m/a-old", "/m/b"]
    files = [
        (
            f"{directory}/{name}",
            "file",
            rng.choice([*SIZES, None]),
            rng.choice([None, timestamp_at(0), timestamp_at(9)]),
            None,
        )
        for directory in directories
        for name in NAMES
    ]
    symlink_chain = [
        (f"/m/chain-{hop}", "dir", None, None, f"/m/chain-{hop + 1}")
        for hop in range(11)
    ]
    link_targets = {
        "loop-1": "loop-2",
        "loop-2": "loop-1",
        "into": "loop-1",
        "self": "self",
        "cut": "gone",
    }
    broken_links = [
        (f"/m/{name}", "broken", None, None, f"/m/{target}")
        for name, target in link_targets.items()
    ]
    dir_entries = [
        (path, "dir", None, None, None) for path in ["/m", "/m/chain-11", *directories]
    ]
    other_entries = [
        ("/m/a/pipe", "other", 0, None, None),
        ("/top.txt", "file", 3, None, None),
    ]
    return files + symlink_chain + broken_links + dir_entries + other_entries


def _make_file_bodies() -> list:
    sizes = [0, 1, 7, 14, 4095, 4096, 4097, 4100, 4102, 20_482]
    paths = [
        directory + name for directory in ("", "_sub/.deep/") for name in NAMES[:-1]
    ]
    root_path_pairs = [(1, path) for path in paths] + [(3, path) for path in paths[::3]]
    return [
        (
            index,
            root,
            path,
            (bytes(range(index, 251)) * 200)[: sizes[index % len(sizes)]],
        )
        for index, (root, path) in enumerate(root_path_pairs)
    ]


def _make_bucket_objects(rng: random.Random) -> list:
    keys = [*KEYS[1:], "p-old/a", "p/", "/lead", "*", "%x"]
    return [
        (bucket, key, rng.choice(SIZES), timestamp_at(rng.choice([0, 5, 9])))
        for bucket in ("main", "side", "unused")
        for key in keys
    ]


def _make_sessions() -> list:
    job_ids = [1, 2, 3, 4, None, 99, 5]
    return [
        (
            session_id,
            job_id,
            "side" if job_id in (3, 4) else "main",
            "p" * (index % 2),
            timestamp_at(index % 3),
            4 * MIB,
        )
        for index, (session_id, job_id) in enumerate(zip(SESSIONS, job_ids))
    ]


def _random_chunks(rng: random.Random, sizes: list) -> list:
    chunk_numbers = rng.sample([1, 2, 3, 10], rng.randrange(4))
    return [
        (chunk_no, rng.choice(['"x"', '"y"']), rng.choice(sizes))
        for chunk_no in chunk_numbers
    ]


def _random_upload_id(rng: random.Random, session_id: str, key: str) -> str | None:
    valid_id = f"{session_id}.{KEYS.index(key)}"
    return rng.choice([None, "", valid_id, valid_id])


def _random_ledger_and_uploads(rng: random.Random) -> tuple[list, list]:
    ledger, uploads = [], []
    for session_id in SESSIONS[:6] + SESSIONS[7:]:
        for key in rng.sample(KEYS, 14 if session_id == SESSIONS[0] else 5):
            chunks = rng.choice([None, _random_chunks(rng, [None, 4 * MIB])])
            upload_id = _random_upload_id(rng, session_id, key)
            done = rng.random() < 0.3
            ledger.append(
                (
                    session_id,
                    key,
                    f"/m/{key}",
                    rng.choice(SIZES[:-1]),
                    upload_id,
                    chunks,
                    done,
                )
            )
            if rng.random() < 0.8:
                open_upload_id = f"{session_id}.{KEYS.index(key)}"
                bucket = _skewed_choice(rng, ["main", "side"])
                uploads.append(
                    (
                        open_upload_id,
                        bucket,
                        key,
                        timestamp_at(0),
                        _random_chunks(rng, [7, 4 * MIB]),
                    )
                )
    return ledger, uploads


def _random_run_id(rng: random.Random, session_id: str) -> str:
    return f"2025030{_skewed_choice(rng, [1, 2])}_020000_{session_id}"


def _random_results(rng: random.Random) -> list:
    rows = []
    for result_id in rng.sample(range(1000), 400):
        session_id = _skewed_choice(rng, SESSIONS)
        key = _skewed_choice(rng, KEYS)
        size = rng.choice(SIZES)
        start = rng.randrange(60) * 10
        rows.append(
            {
                "result_id": result_id,
                "run_id": _random_run_id(rng, session_id),
                "session_id": session_id,
                "object_key": key,
                "local_path": rng.choice([f"/m/{key}", "bare", "/top"]),
                "size_bytes": size,
                "status": _skewed_choice(rng, ["done", "failed", "skipped"]),
                "transferred_bytes": size,
                "resumed_bytes": rng.choice([0, size // 2]),
                "upload_id": _random_upload_id(rng, session_id, key),
                "chunks": rng.choice([None, _random_chunks(rng, [None])]),
                "started_at": rng.choice(
                    [
                        None,
                        timestamp_at(start),
                        timestamp_at(start),
                        timestamp_at(start),
                    ]
                ),
                "ended_at": timestamp_at(
                    start + rng.choice([0, 0.000001, 5, 10, 59.9, 90_004])
                ),
                "error_text": rng.choice(
                    [None, "", " : x", " Timeout : 3 s", "timeout", "a\nb: c"]
                ),
            }
        )
    return rows


def _random_samples(rng: random.Random) -> list:
    offsets_s = [0, 0, 1, 5, 6, 10, 15.000001, 30, 35, 100]
    return [
        (
            sample_id,
            _random_run_id(rng, _skewed_choice(rng, [*SESSIONS, "no-results"])),
            _skewed_choice(rng, [*KEYS[:4], None]),
            round(rng.choice(offsets_s) * 1e6),
            rng.choice([0, 1, 1000]),
        )
        for sample_id in rng.sample(range(1000), 300)
    ]


def _random_probes(rng: random.Random) -> list:
    rows = []
    for probe_id in range(90):
        endpoint = ["", "fast", "dead"][probe_id // 5 % 3]
        kind = rng.choice(["latency", "put"])
        size = rng.choice([0, MIB, 4 * MIB]) if kind == "put" else 0
        succeeded = endpoint != "dead" and rng.random() < 0.9
        elapsed_s = rng.choice([None, 0.0, 0.25, 2.0])
        probed_at = timestamp_at(rng.choice([0, 10, 300]))
        rows.append(
            (
                probe_id,
                probe_id // 5,
                endpoint,
                "r",
                kind,
                size,
                elapsed_s,
                succeeded,
                probed_at,
            )
        )
    return rows


def _random_event(rng: random.Random) -> dict:
    event_types = [
        "file_done",
        "file_start",
        "file_error",
        "file_skipped",
        "session_start",
        "session_end",
    ]
    timestamps = [
        "2025-03-01T07:05:09Z",
        "2025-03-02T23:59:59Z",
        "2025-02-30T10:00:00Z",
        "soon",
        "",
    ]
    event = {
        "event": rng.choice([*event_types, "benchmark", "FILE_DONE"]),
        "timestamp": rng.choice(timestamps),
        "session_id": rng.choice(["torn", "null-files", SESSIONS[0]]),
        "s3_key": _skewed_choice(rng, KEYS[:-1]),
        "bucket": rng.choice(["main", "side"]),
        "source_paths": rng.choice([[], ["/m/a", "/m/b"]]),
        "size": rng.choice(SIZES),
        "resume": rng.random() < 0.5,
    }
    string_fields = "user hostname endpoint local_path error reason speed_human transferred_human".split()
    count_fields = "total_files completed_files failed_files skipped_files".split()
    event |= {name: rng.choice(["", "x", "Y  "]) for name in string_fields}
    event |= {name: rng.randrange(2) for name in count_fields}
    event |= {
        name: rng.choice([0, 1.25, 7.35])
        for name in ("latency_ms", "upload_mbps", "speed_bytes_sec")
    }
    for name in rng.sample(list(event), 4):
        event[name] = rng.choice([None, {"nested": [1]}, 1.0, "7", True])
    del event[rng.choice(list(event))]
    return event


def _random_log_lines(rng: random.Random) -> list:
    log_names = [f"202503{day:02d}_020000_{SESSIONS[0]}.log" for day in range(3, 12)]
    rows = []
    for line_no in rng.sample(range(5000), 600):
        text = json.dumps(_random_event(rng), ensure_ascii=rng.random() < 0.5)
        edge_case_lines = [
            *["", " \t", "{}", "[1]", "null", "plain", "{'event': 'file_done'}"],
            *[f"  {text} \t", text[:-9], text + text, f"{text},{text}", f"[{text}]"],
            text.replace("file_", "file\\u005f"),
        ]
        log_name = _skewed_choice(
            rng, [*log_names, "a 100%+b.log", "x.LOG", "x.log.bak"]
        )
        rows.append(
            (
                log_name,
                line_no,
                text if rng.random() < 0.7 else rng.choice(edge_case_lines),
            )
        )
    end_event = {
        "event": "session_end",
        "completed_files": 0,
        "failed_files": 0,
        "skipped_files": 0,
    }
    return [*rows, ("7.log", 1, "only noise"), ("sound.log", 1, json.dumps(end_event))]


def _random_checkpoints(rng: random.Random) -> list:
    def make_checkpoint(session_id: str) -> dict:
        parts = [
            {"PartNumber": 1, "ETag": "e", "Size": 8},
            {"PartNumber": 3, "ETag": "e"},
        ]
        files = {}
        for key in KEYS[:10]:
            optional_fields = {
                "upload_id": _random_upload_id(rng, session_id, key),
                "completed_parts": parts[: rng.randrange(3)],
                "done": rng.random() < 0.3,
            }
            included_fields = {
                name: value
                for name, value in optional_fields.items()
                if rng.random() < 0.8
            }
            files[f"entry {key}"] = {
                "local_path": "/m",
                "s3_key": key,
                "size": 20,
                **included_fields,
            }
        header = {
            "session_id": session_id,
            "bucket": "main",
            "prefix": "",
            "created_at": 1740787259.9,
        }
        return {**header, "files": files}

    valid_checkpoint = make_checkpoint(SESSIONS[0])
    entry = {"local_path": "/m", "s3_key": "k", "size": 1}
    header = {
        name: value for name, value in valid_checkpoint.items() if name != "files"
    }
    checkpoints = {
        **{session_id: make_checkpoint(session_id) for session_id in SESSIONS[1:3]},
        SESSIONS[0]: valid_checkpoint,
        ".hidden copy": valid_checkpoint,
        "no-files": {**header, "created_at": 1740787200, "note": [1]},
        "empty-files": {**header, "files": {}},
        "null-files": {**header, "files": None},
        "list-files": {**header, "files": []},
        "null-entry": {**header, "files": {"k": None}},
        "text-entry": {**header, "files": {"k": "x"}},
        "extra-field": {**header, "files": {"ok": entry, "k": {**entry, "retries": 1}}},
        "text-size": {**header, "files": {"k": {**entry, "size": "1"}}},
        "float-size": {**header, "files": {"k": {**entry, "size": 1.0}}},
        "number-id": {**valid_checkpoint, "session_id": 7},
        "text-time": {**valid_checkpoint, "created_at": "1740787200"},
        "array": [valid_checkpoint],
    }
    text = json.dumps(valid_checkpoint, indent=2)
    raw_files = [
        ("torn.json", text[:-20]),
        ("glued.json", text + "{}"),
        ("empty.json", ""),
        ("a.json.tmp", text),
    ]
    return raw_files + [
        (f"{name}.json", json.dumps(body, indent=2))
        for name, body in checkpoints.items()
    ]
