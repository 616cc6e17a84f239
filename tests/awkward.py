"""A small synthetic test dataset made up mostly of edge cases.

Values are drawn from short lists, so that ties, duplicates and exact boundary values are common.
File contents are deliberately corrupted.
"""

import gzip
import math
from itertools import count, product
from random import Random

from orbitloom.schemas import FILE_TYPES, SOLUTION_COLUMNS
from tests import samples
from tests.samples import DAY, HOUR, MIDNIGHT

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

NAMES = [
    *(
        "equa0680.24o",
        "EQUA0680.24O",
        "equa0680.24n",
        "rover.obs",
        "rover.nav",
        "pole_1.obs",
        "a.o",
        "",
        "nodot",
    ),
    *(
        ".hidden",
        "dot.",
        "a,b.24o",
        "q\"u'o.24o",
        " sp ace .obs",
        "ÅSA$1.obs",
        "😀bc.24o",
        "line\nfeed.obs",
        "\\N",
    ),
    *("back\\1.obs", "\N{BYTE ORDER MARK}mark.obs"),
]
MIDNIGHTS = [MIDNIGHT, MIDNIGHT, MIDNIGHT + DAY, -DAY]
START_OFFSETS = [0, 0, 0, 1, 30, HOUR, HOUR + 30, HOUR + 31, DAY - 1, DAY + 1]
END_OFFSETS = [
    HOUR,
    DAY - HOUR - 1,
    DAY - HOUR,
    DAY - 30,
    DAY - 1,
    DAY - 1,
    DAY,
    DAY + HOUR - 2,
    DAY + HOUR - 1,
    -1,
]

PROFILES = [
    (
        "PPP.conf",
        "file-satantfile = /aux/a.atx \nfile-rcvantfile=/aux/a.atx\nfile-dcbfile=/aux/$1\\b\nfile-ionofile=",
    ),
    (
        "S_PP.conf",
        "#file-rcvantfile =/other/a.atx\r\nfile-rcvantfile=/aux/a.atx\r\n# file-ionofile, höjd\r\nend\r\n",
    ),
    (".conf", "file-satantfile\t=/aux/a.atx\nfile-dcbfile=\nfile-dcbfile=/aux/a.atx"),
    (".conf", "file-satantfile\t=/aux/a.atx\nfile-dcbfile=\nfile-dcbfile=/aux/a.atx"),
    ("TRIAL.CONF", ""),
]
AUXILIARY_FILES = [
    ("/aux/a.atx", b"first"),
    ("/other/a.atx", b"second"),
    ("/aux/$1\\b", b""),
    ("/aux/unused", b"\xff"),
]

STATIONS = [
    ("equa", "tropic", "MODEL A", -0.05, -0.05, 10.0),
    ("twin", "tropic", "MODEL B", -0.05, -0.05, 12.0),
    ("near", "tropic", None, 0.05, 0.05, 0.0),
    ("east", "dateline", "MODEL A", 10.0, 179.9999999, 5.0),
    ("west", "dateline", "MODEL A", 10.0, -179.95, 5.0),
    ("pole", None, "MODEL B", 89.99, 30.0, 2800.0),
    ("åsa$", "north", "MODEL B", 89.95, -150.0, 2800.0),
    ("rove", "north", None, None, None, None),
    ("nanh", "north", "MODEL A", 1.0, 1.0, math.nan),
    ("infl", "north", "MODEL A", math.inf, 1.0, 1.0),
]

NUMBERS = [
    *["1.5", "-0.25", "7"] * 30,
    ".5",
    "5.",
    "+1e3",
    "-1E-2",
    "nan",
    "-NaN",
    "+nan",
    "INF",
    "-Infinity",
    "1e999",
]
NON_NUMBERS = [
    "0.5d",
    "1f",
    "1,5",
    "*****",
    "0x1p3",
    "1_000",
    ".",
    "e5",
    "--1",
    "infinit",
    "٣",
]
DATES = [
    *["2024/03/08"] * 20,
    "2024/02/29",
    "1969/12/31",
    "2023/02/29",
    "2024/13/01",
    "2024/3/8",
    "0000/01/01",
]
TIMES_OF_DAY = [
    *["00:00:00.000", "00:00:30.999999", "23:59:59.9"] * 7,
    "24:00:00.0",
    "00:00:60.0",
    "00:00:00",
    "1:02:03.0",
]
OTHER_LINES = [
    "",
    "%",
    "x",
    "é",
    "% comment",
    "  % indented",
    "   ",
    "\r",
    "2024/03/08",
    "2024/03/08 00:00:00.0 1 2",
]


def _generate_catalog(rng: Random) -> list[tuple]:
    rows = [row for midnight in (MIDNIGHT, -DAY) for row in samples.products(midnight)]
    file_types = ["obs"] * 12 + ["rinex"] * 3 + ["sp3", "clk", "ionex", "OBS"]
    for _ in range(130):
        midnight = rng.choice(MIDNIGHTS)
        start, end = (
            None if rng.random() < 0.04 else midnight + rng.choice(offsets)
            for offsets in (START_OFFSETS, END_OFFSETS)
        )
        name, file_type, path, *_ = samples.catalog_row(
            rng.choice(NAMES), rng.choice(file_types), start, end
        )
        rows.append(
            (
                name,
                file_type,
                rng.choice([*[path] * 8, path.replace("/tmp", "/old"), "/shared"]),
                start,
                end,
            )
        )
    for file_type, (start, end) in product(
        FILE_TYPES, [(INT_MIN, INT_MIN + 9), (INT_MAX - 9, INT_MAX)]
    ):
        rows.append(samples.catalog_row("edge.dat", file_type, start, end))
    for name, file_type in product(
        ["peer.one", "peer.two", "Peer.one"], ["obs", "rinex"]
    ):
        rows += [
            samples.catalog_row(name, file_type, MIDNIGHT + 1, MIDNIGHT + DAY - 2)
        ] * 2
    rows.append(samples.catalog_row("wild.obs", "obs", INT_MAX, INT_MIN))
    rows.append(
        samples.catalog_row(
            "equa_long.obs", "obs", MIDNIGHT - 3 * DAY, MIDNIGHT + HOUR + 30
        )
    )
    return rows + rng.sample(rows, 15)


def _generate_orbits_and_observation(rng: Random, time: int) -> str:
    """Generate orbits and a matching observation record, with some satellites unusable."""
    orbit_rng = Random(time)
    states = {
        f"G{n:02}": [
            20_000,
            *orbit_rng.sample(range(-15_000, 15_000), 2),
            rng.random() / 100,
        ]
        for n in range(1, 9)
    }
    pseudoranges = [
        (satellite, 1000 * math.dist(state[:3], (6378, -5.5, -5.5)) + 42)
        for satellite, state in states.items()
    ]
    states["G08"][3] = 999_999.999999
    observations = [*pseudoranges[rng.randrange(5) :], ("G07", 1.0)]
    return samples.orbit_record(time, states) + samples.observation_record(
        time, observations, rng.random() < 0.5
    )


def _generate_file_text(rng: Random) -> str:
    midnight = rng.choice(
        [MIDNIGHT, MIDNIGHT, MIDNIGHT, MIDNIGHT + DAY, 946_598_400, INT_MAX - HOUR]
    )
    offsets = [
        rng.choice(START_OFFSETS),
        *rng.choices([30, 60, 90, 150], k=rng.randrange(6)),
        rng.choice(END_OFFSETS),
    ]
    times = [midnight + offset for offset in offsets]
    old_layout = rng.random() < 0.4
    header = samples.observation_header(
        rng.choice(["EQUA", ""]), "MODEL A", (6_378_142, -5566, -5529), midnight
    )
    parts = [
        *[samples.observations(*times, old_layout=old_layout)] * 3,
        *[header + samples.observations(*times)] * 3,
        *[_generate_orbits_and_observation(rng, times[1])] * 2,
        samples.broadcast(
            *times, satellite=rng.choice(["G07", "E11"]), old_layout=old_layout
        ),
        samples.navigation(rng.choice(["R05", "S23"]), *times),
        *(build(*times) for build in (samples.maps, samples.clocks, samples.orbits)),
        "> 2023 02 29 00 00  0.0000000  0  1\n*  2024  3  8  0  0 60.0\nR01 2024 04 31 00 00 00\n<html>gone</html>\n",
    ]
    text = "".join(rng.sample(parts, rng.choice([1, 1, 1, 2, 3])))
    text = text.replace("\n", rng.choice(["\n", "\n", "\r\n"]))
    return text[: rng.randrange(len(text))] if rng.random() < 0.2 else text


def _files(rng: Random) -> list[tuple[str, str | None]]:
    directories = [
        *["/in/"] * 12,
        "",
        "/with.sp3/",
        "/with.CLK/",
        "/with.Sp3/",
        "/a.clk/b.SP3/",
    ]
    files = [
        (rng.choice(directories) + rng.choice(NAMES), _generate_file_text(rng))
        for _ in range(110)
    ]
    files += [
        ("/in/world.sp3", samples.orbits(MIDNIGHT, MIDNIGHT + DAY - 1)),
        ("/in/late.sp3", samples.orbits(MIDNIGHT, MIDNIGHT + HOUR)),
        ("/in/null.obs", None),
        ("/in/empty.obs", ""),
    ]
    redelivered_files = [
        (path, text + rng.choice(["", "\n"]))
        for path, text in rng.sample(files[:110], 15)
    ]
    return files + redelivered_files


def _generate_archive(rng: Random, text: str) -> bytes | None:
    data = text.encode() + rng.choice([b"", b"\n\xff\xfe"])
    valid_archives = [samples.compress(data), gzip.compress(data, mtime=0)]
    return rng.choice(
        [
            *valid_archives * 3,
            *(archive[: len(archive) // 2] for archive in valid_archives),
            data,
            b"",
            None,
        ]
    )


def _generate_deliveries(rng: Random, files: list[tuple]) -> list[tuple]:
    arrival_offsets = [-0.5, 0, 0, DAY - 0.001]
    return [
        (
            delivery_id,
            path,
            samples.to_datetime(MIDNIGHT + 2 * DAY + rng.choice(arrival_offsets)),
            content,
        )
        for delivery_id, (path, content) in zip(
            rng.sample(range(-50, 500), len(files)), files, strict=True
        )
    ]


def _generate_solver_runs(rng: Random, catalog: list[tuple]) -> list[tuple]:
    observations = rng.sample([row for row in catalog if row[1] == "obs"], 40)
    console_outputs = [
        "",
        "fine",
        " ERROR: first\r\n\terror: last \r\nbye",
        "no error: here",
        "Error:\x0b",
        "a\rerror: b",
    ]
    rows = []
    for run_id in range(260):
        name, _, path, *_ = rng.choice(observations)
        config = rng.choice(["PPP.conf", "PPP.conf", "S_PP.conf", "other.conf"])
        started_at = samples.to_datetime(
            rng.choice([MIDNIGHT, -DAY]) + rng.choice([0, 0, 899.999999, 900, HOUR])
        )
        duration_seconds = rng.choice([0.0, 1.5, 1.5, 1.5, 2.0, 4.5, 4.6, 700.25, None])
        outcome = (
            duration_seconds,
            rng.choice([0, 0, 0, 0, 1, -9]),
            rng.choice(console_outputs),
        )
        completion_fields = (None, None, None) if rng.random() < 0.08 else outcome
        rows.append(
            (
                run_id,
                rng.randrange(4),
                name,
                path,
                config,
                rng.choice("ab"),
                started_at,
                *completion_fields,
            )
        )
    return [
        *rows,
        (
            260,
            9,
            "lone.obs",
            "/lone",
            "PPP.conf",
            "c",
            samples.to_datetime(MIDNIGHT),
            None,
            None,
            None,
        ),
    ]


def _generate_solution_line(rng: Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(OTHER_LINES)
    tokens = [
        rng.choice(DATES),
        rng.choice(TIMES_OF_DAY),
        *rng.choices(NUMBERS, k=rng.choice([13] * 12 + [14])),
    ]
    if rng.random() < 0.1:
        tokens[rng.randrange(2, 15)] = rng.choice(NON_NUMBERS)
    separator = rng.choice([*[" "] * 6, "   ", "\t", " \x0b\x0c", "\N{NO-BREAK SPACE}"])
    return (
        rng.choice(["", "", " \t"])
        + separator.join(tokens)
        + rng.choice(["", "", "\r", "  "])
    )


def _generate_positions(rng: Random) -> list[tuple]:
    station_coords = {code: coords for code, _, _, *coords in STATIONS[:7]}
    stems = ["equa0680"] * 5 + [
        "EQUA0680",
        "twin",
        "near",
        "east",
        "east",
        "west",
        "pole_1",
        "ÅSA$1",
        "rover",
        "nanh",
    ]
    time_offsets = [
        0,
        0,
        1,
        30,
        HOUR,
        3 * HOUR,
        6 * HOUR,
        6 * HOUR + 1,
        9 * HOUR + 2,
        DAY - 30,
        DAY - 1,
    ]
    rows = [
        samples.position("far_PPP.conf", time)
        for time in (-62_135_596_800, 253_402_300_799)
    ]
    for _ in range(1300):
        name = rng.choice([*stems, ""]) + rng.choice(
            [*["_PPP.conf"] * 5, "_SPP.conf", "_SPP.conf", "_", ""]
        )
        day = rng.choice([0, 0, 0, 0, 1, 2, 3, 5, 6, 7, -MIDNIGHT // DAY - 1])
        latitude, longitude, height = station_coords.get(
            name[:4].lower(), (-0.06, rng.uniform(-0.3, 0.3), 0.0)
        )
        noise_stddev = rng.choice([*[0.03] * 20, 0.4, 30.0])
        north, east, up = (rng.gauss(0, noise_stddev) for _ in range(3))
        values = {
            "latitude": latitude + (north + (0.3 if day > 2 else 0)) / 111_320,
            "longitude": (longitude + east / 111_320 + 180) % 360 - 180,
            "height": height + round(up, 2),
            "q": rng.choice([1, 1, 6, 6, 6, 6, 2, 3, 4, 5, 0, 1.5]),
            "ns": rng.randrange(4, 9),
            **{
                column: rng.choice([0.02, 0.02, 0.05, 0.05, 0.05, 0.1, 0.0])
                for column in ("sdn_m", "sde_m", "sdu_m")
            },
            "sdne_m": rng.choice([0.0, 0.011, -0.017, 0.3]),
        }
        if rng.random() < 0.05:
            values[rng.choice(SOLUTION_COLUMNS)] = rng.choice(
                [math.nan, math.inf, -math.inf]
            )
        rows.append(
            samples.position(
                name, MIDNIGHT + day * DAY + rng.choice(time_offsets), **values
            )
        )
    return rows + rng.sample(rows, 80)


def _generate_solver_outputs(rng: Random) -> list[tuple]:
    names = [
        "equa0680_PPP.pos",
        "equa0680_PPP.pos",
        "_a: [b].pos",
        ".pos",
        "x.pos.pos",
        "x.POS",
        "kept.pos/x.txt",
    ]
    texts = [None, "", samples.solution_line(MIDNIGHT)]
    texts += [
        rng.choice(["\n", "\r\n", "\r"]).join(
            _generate_solution_line(rng) for _ in range(9)
        )
        for _ in range(30)
    ]
    return [
        (output_id, f"/out/{output_id % 2}/{names[output_id // 3 % 7]}", text)
        for output_id, text in enumerate(texts)
    ]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    catalog = _generate_catalog(rng)
    files = _files(rng)
    archives = [
        (path + rng.choice([".Z", ".Z", ".z", ""]), _generate_archive(rng, text))
        for path, text in files[80:110]
    ]
    runs = _generate_solver_runs(rng, catalog)
    line_numbers = count(1)
    return {
        "gnss_files": catalog,
        "incoming_files": _generate_deliveries(rng, files),
        "incoming_archives": _generate_deliveries(rng, archives),
        "profiles": PROFILES,
        "side_files": AUXILIARY_FILES,
        "solver_runs": runs,
        "solver_lines": [
            (
                rng.randrange(len(runs) + 5),
                next(line_numbers),
                _generate_solution_line(rng),
            )
            for _ in range(900)
        ],
        "stored_positions": _generate_positions(rng),
        "stations": STATIONS,
        "solver_outputs": _generate_solver_outputs(rng),
    }
