"""Edge-case rows for every table. All data is synthetic, including the malformed JSON and CSV."""

import json
from datetime import datetime

from mixlens.operators.target import DEFAULT_TARGET as TARGET
from tests.support import make_entry_rows

INT_MAX = 2**31 - 1
BIG_PID = 2**62
EDGE_CASE_NAMES = [
    "",
    " ",
    " padded\t",
    'a,"b"',
    '"',
    "back\\slash\\",
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends",
    "#hash",
    "null",
    "0042",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{MULTIPLE MUSICAL NOTES}",
]


def entry(track, artist="odd:artist", **changes):
    fields = {
        "track_uri": track,
        "track_name": "Name",
        "duration_ms": 1000,
        "artist_uri": artist,
        "artist_name": "Artist",
        "album_uri": "odd:album",
        "album_name": "Album",
    }
    return fields | changes


def make_playlist(pid, tracks, **changes):
    return {"pid": pid, "name": "List", "num_followers": 1, "tracks": tracks} | changes


def make_slice_json(*playlists):
    return json.dumps({"playlists": playlists})


def make_timestamp(day):
    return datetime(2025, 3, day)


def make_listener_event(event_type, **fields):
    event_fields = {name.replace("_", " "): value for name, value in fields.items()}
    return json.dumps({"Event": f"SparkListener{event_type}", **event_fields})


def start(job_id, time_ms):
    return make_listener_event("JobStart", Job_ID=job_id, Submission_Time=time_ms)


def end(job_id, time_ms):
    return make_listener_event("JobEnd", Job_ID=job_id, Completion_Time=time_ms)


def make_task_end_event(stage_id, duration_ms, reason="Success", written=1024):
    return make_listener_event(
        "TaskEnd",
        Stage_ID=stage_id,
        Task_End_Reason={"Reason": reason},
        Task_Info={"Launch Time": 100, "Finish Time": 100 + duration_ms},
        Task_Metrics={"Shuffle Write Metrics": {"Shuffle Bytes Written": written}},
    )


_VALID_SLICE = make_slice_json(
    make_playlist(
        BIG_PID, [entry(TARGET), entry("odd:a", pos=9), entry("odd:a", "odd:0")]
    )
)
_SLICES = [
    _VALID_SLICE,
    _VALID_SLICE,
    f"\n {_VALID_SLICE} \n",
    make_slice_json(),
    make_slice_json(make_playlist(-1, [])),
    make_slice_json(
        *(
            make_playlist(
                -2, [entry(name, name, track_name=name, artist_name=name)], name=name
            )
            for name in EDGE_CASE_NAMES
        )
    ),
    make_slice_json(make_playlist(-3, [entry("uri", "uri", artist_name="name")])),
    make_slice_json(
        make_playlist(-4, [entry("odd:a", track_name=None, duration_ms=None)])
    ),
    make_slice_json(
        make_playlist(-5, [None, entry(None)]), None, make_playlist(None, None)
    ),
    make_slice_json(make_playlist(-6, [], name=42)),
    make_slice_json(make_playlist(-7, [entry("odd:a", album_name={"nested": 1})])),
    make_slice_json(make_playlist(-8, [entry("odd:a", duration_ms=INT_MAX + 1)])),
    make_slice_json(make_playlist(-9, [entry("odd:a", duration_ms="")])),
    make_slice_json(make_playlist("10", [])),
    make_slice_json(make_playlist(1.0, [])),
    make_slice_json(make_playlist(-11, ["text"])),
    make_slice_json(make_playlist(-12, {})),
    make_slice_json([]),
    _VALID_SLICE + _VALID_SLICE,
    _VALID_SLICE + "," + _VALID_SLICE,
    _VALID_SLICE + " trailing",
    _VALID_SLICE + "]}",
    _VALID_SLICE[:-1],
    _VALID_SLICE.replace('"', "'"),
    f"[{_VALID_SLICE}]",
    '{"playlists": {}}',
    "{}",
    "null",
    "",
]

_CSV_LINES = {
    "playlists": [
        "pid,name,numFollowers",
        '2,"a,b",4',
        "3,extra,5,zz",
        "4,short",
        "\t6 , pad ,\x017 ",
        "7,,8",
        "8,e,",
        "9,big,2147483648",
        "10,f,1.0",
        "+11,sign,-007",
        '12,stray",3,4',
        '13,"1","2"',
        "14,wide,\N{FULLWIDTH DIGIT ONE}",
        "9223372036854775808,huge,1",
        "",
        ",,,",
        "pid,name,numFollowers",
    ],
    "tracks": [
        "odd:a,One,1,odd:z,,Album",
        "odd:a,Again,1,odd:y,,Album",
        "odd:b,Two,1,odd:y,album,",
        "odd:b,Two,1,odd:y,album, ",
        ',"No, URI",1,odd:z,album,"12"" Mix"',
    ],
    "artists": ["uri,name", "odd:y,Y", "odd:z,Z", "odd:z,Z", "odd:x,", 'odd:w,a,"b,c'],
    "tracks_in_playlist": [
        "-1,odd:a,0",
        "-1,odd:b,1",
        "-1,,2",
        f"-1,{TARGET},3",
        "x,odd:a,0",
    ],
    "albums": ["an,unknown,table"],
}

_EVENT_LOGS = {
    "odd/unreadable": [
        "",
        "{",
        "[]",
        "null",
        start(1, 5) * 2,
        start("1", 5),
        make_task_end_event(1, 5, reason=7),
    ],
    "odd/overlaps": [
        make_listener_event("ApplicationStart", App_Name="first"),
        make_listener_event("ApplicationStart", App_Name="second"),
        end(0, 200_000),
        start(0, 5),
        start(0, 100),
        start(0, None),
        start(1, 150),
        end(1, 70_000),
        start(2, 200_000),
        end(2, 200_010),
        start(3, 900_000),
        end(3, 900_001),
        start(4, 50),
        end(4, 40),
        end(5, 1),
        start(6, 1),
        start(None, 1),
    ],
    "odd/tasks": [
        make_listener_event("ApplicationStart"),
        *(
            make_task_end_event(0, duration_ms)
            for duration_ms in (1, 2, 2, 70_000, 200_000, 900_000)
        ),
        *(make_task_end_event(1, duration_ms) for duration_ms in (0, 0, 9)),
        make_task_end_event(2, 5, reason="ExceptionFailure"),
        make_task_end_event(2, 5, reason=None, written=None),
        make_task_end_event(3, -4),
        make_task_end_event(None, 1),
        make_listener_event("TaskEnd"),
    ],
}

_ALBUM_TRACKS = ["odd:a", "odd:b", "odd:c"]
_RESENT_UPDATE = (
    9003,
    -1,
    "resent",
    2,
    make_timestamp(3),
    [entry("odd:a"), entry("odd:a"), entry("odd:new", None)],
)

TABLES = {
    "tracks_in_playlist": [
        *make_entry_rows(
            {
                -1: [*_ALBUM_TRACKS, "odd:a", TARGET, TARGET, None, "odd:A", ""],
                -2: [None],
                -3: ["odd:alone", "odd:alone"],
                -4: EDGE_CASE_NAMES,
                -5: EDGE_CASE_NAMES[::-1] + EDGE_CASE_NAMES,
                BIG_PID: ["odd:x", "odd:y"],
                **{-100 - i: [*_ALBUM_TRACKS, "odd:d", "odd:e"] for i in range(21)},
            }
        ),
        (-1, "odd:b", 0),
        (-1, "odd:c", 2),
        *(
            (-6, track, pos)
            for track, pos in zip(_ALBUM_TRACKS, range(INT_MAX - 2, INT_MAX + 1))
        ),
        *(
            (-7, track, pos)
            for track, pos in zip(_ALBUM_TRACKS, range(-INT_MAX - 1, 0))
        ),
        *((-8, _ALBUM_TRACKS[pos % 2], pos) for pos in range(4090, 4100)),
    ],
    "playlists": [
        *((-4, name, i) for i, name in enumerate(EDGE_CASE_NAMES)),
        (-1, None, None),
        (-1, None, None),
        (-100, " İYİ  ΟΔΟΣ!", -5),
        (-101, "İyİ-οδος", INT_MAX),
        (-102, "İYİ ΟΔΟΣ", INT_MAX),
        (-102, "İYİ ΟΔΟΣ?", 0),
        (-999, "empty", 3),
    ],
    "tracks": [
        *(
            (track, "Same \t Song", 10, "odd:artist", "odd:album", "Album")
            for track in _ALBUM_TRACKS * 2
        ),
        *((name, name, INT_MAX, "odd:artist", "", name) for name in EDGE_CASE_NAMES),
        ("odd:d", " same song", 0, "odd:artist", None, None),
        ("odd:d", None, -1, "odd:0 unlisted", None, None),
        ("odd:e", None, None, None, None, None),
        ("odd:unused 1", "Unheard", 1, "odd:artist", None, None),
        ("odd:unused 2", "UNHEARD", 1, "odd:artist", None, None),
    ],
    "artists": [
        ("odd:artist", None),
        ("odd:artist", ""),
        ("odd:artist", ""),
        ("odd:idle", None),
    ],
    "playlist_updates": [
        (9001, -1, "late", 1, make_timestamp(1), [entry("odd:b"), None, entry(None)]),
        (9002, -1, "undated", 1, None, [entry("odd:c")]),
        _RESENT_UPDATE,
        _RESENT_UPDATE,
        (9004, -4, None, None, make_timestamp(3), [entry("odd:a")]),
        (9005, -4, None, None, make_timestamp(3), None),
        (9006, -5, "emptied", 0, None, []),
        (
            9007,
            -1000,
            "new",
            0,
            make_timestamp(28),
            [entry(name, name) for name in EDGE_CASE_NAMES],
        ),
    ],
    "target_requests": [
        (-i, track, make_timestamp(1))
        for i, track in enumerate(
            [None, "", "odd:alone", "odd:x", "odd:x", " odd:a"], 1
        )
    ],
    "slice_files": [
        *(
            (f"{i:02}.json", make_timestamp(1 + i % 28), body)
            for i, body in enumerate(_SLICES)
        ),
        ("0.JSON", make_timestamp(15), _VALID_SLICE),
    ],
    "csv_lines": [
        (f"{table}/odd.csv", line_number, table, line)
        for table, lines in _CSV_LINES.items()
        for line_number, line in enumerate(lines, 1)
    ],
    "run_log_lines": [
        (run, line_number, line)
        for run, lines in _EVENT_LOGS.items()
        for line_number, line in enumerate(lines, 1)
    ],
}
