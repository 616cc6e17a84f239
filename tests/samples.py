"""Builders for synthetic file contents and table rows used in tests."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from orbitloom.schemas import SOLUTION_COLUMNS

HOUR = 3600
DAY = 86_400
# 2024-03-08 00:00:00 UTC.
MIDNIGHT = 1_709_856_000

_GPS_EPOCH = 315_964_800


def to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def _format_timestamp(seconds: int) -> str:
    return f"{to_datetime(seconds):%Y %m %d %H %M} {to_datetime(seconds).second:2}"


def _format_short_timestamp(seconds: int) -> str:
    return f"{to_datetime(seconds):%y}" + "".join(
        f"{part:3}" for part in to_datetime(seconds).timetuple()[1:6]
    )


def observation_header(
    marker: str, receiver: str, position_xyz: Sequence[float], first_time: int
) -> str:
    fields = {
        "MARKER NAME": marker,
        "REC # / TYPE / VERS": f"{'7001':20}{receiver:20}1.0",
        "APPROX POSITION XYZ": "".join(f"{value:14.4f}" for value in position_xyz),
        "TIME OF FIRST OBS": "".join(
            f"{part:6}" for part in to_datetime(first_time).timetuple()[:6]
        )
        + ".0000000",
    }
    return "".join(f"{text:60}{label}\n" for label, text in fields.items())


def observation_record(
    time: int, ranges: Sequence[tuple[str, float]] = (), old_layout: bool = False
) -> str:
    if old_layout:
        header = f" {_format_short_timestamp(time)}.0000000  0{len(ranges):3}{''.join(satellite for satellite, _ in ranges)}\n"
        return header + "".join(
            f"{range_m:14.3f}          40.000\n" for _, range_m in ranges
        )
    header = f"> {_format_timestamp(time)}.0000000  0{len(ranges):3}\n"
    return header + "".join(
        f"{satellite}{range_m:14.3f}          40.000\n" for satellite, range_m in ranges
    )


def observations(*times: int, old_layout: bool = False) -> str:
    return "".join(
        observation_record(time, [("G01", 2.1e7), ("G02", 2.2e7)], old_layout)
        for time in times
    )


def broadcast(*times: int, satellite: str = "G07", old_layout: bool = False) -> str:
    """Build broadcast records whose GPS week and time of ephemeris encode `times`; epoch lines are 16 seconds earlier."""
    text = ""
    for time in times:
        week, toe = divmod(time - _GPS_EPOCH, 7 * DAY)
        rows = [(0, 0, 0), (0, 0, 0), (toe, 0, 0), (0, 0, 0), (0, 0, week), (0, 0, 0)]
        body = "".join(
            " " * (3 if old_layout else 4) + "".join(f"{v:19.12E}" for v in row) + "\n"
            for row in rows
        )
        if old_layout:
            text += f"{int(satellite[1:]):2} {_format_short_timestamp(time - 16)}.0-1.0D-04\n{body.replace('E', 'D')}"
        else:
            text += f"{satellite} {_format_timestamp(time - 16)}-1.0E-04\n{body}"
    return text


def navigation(satellite: str, *times: int) -> str:
    """Build navigation records for a GLONASS (e.g. `R05`) or SBAS (e.g. `S23`) satellite."""
    return "".join(
        f"{satellite} {_format_timestamp(time)} 1.0E-04\n     1.0E+04\n"
        for time in times
    )


def maps(*times: int) -> str:
    return "".join(
        f"  {_format_timestamp(time):58}EPOCH OF CURRENT MAP\n  160  166  140\n"
        for time in times
    )


def clocks(*times: int) -> str:
    return "".join(
        f"AS G01  {_format_timestamp(time)}.000000  1    3.2E-04\n" for time in times
    )


def orbit_record(time: int, states: Mapping[str, Sequence[float]]) -> str:
    """Build an orbit record from each satellite's x, y and z in kilometres and clock error in microseconds."""
    lines = (
        f"P{satellite}{''.join(f'{value:14.6f}' for value in state)}\n"
        for satellite, state in states.items()
    )
    return f"*  {_format_timestamp(time)}.00000000\n{''.join(lines)}"


def orbits(*times: int) -> str:
    return "".join(
        orbit_record(time, {"G01": (15_000, 15_000, 15_000, 10)}) for time in times
    )


def compress(data: bytes, max_bits: int = 16, clear_when_full: bool = False) -> bytes:
    """Compress bytes in the Unix `compress` (LZW) format."""
    initial_table = {bytes([value]): value for value in range(256)}
    table = dict(initial_table)
    prefix = b""
    segments = [(9, [])]
    for byte in (bytes([value]) for value in data):
        if prefix + byte in table:
            prefix += byte
            continue
        width, codes = segments[-1]
        codes.append(table[prefix])
        next_code = len(table) + 1
        if next_code >= 1 << width and width < max_bits:
            segments.append((width + 1, []))
        if next_code < 1 << max_bits:
            table[prefix + byte] = next_code
        elif clear_when_full:
            codes.append(256)
            table = dict(initial_table)
            segments.append((9, []))
        prefix = byte
    if prefix:
        segments[-1][1].append(table[prefix])

    compressed = bytearray([0x1F, 0x9D, 0x80 | max_bits])
    for segment_number, (width, codes) in enumerate(segments, start=1):
        padded = (
            codes
            if segment_number == len(segments)
            else codes + [0] * (-len(codes) % 8)
        )
        for group in (padded[start : start + 8] for start in range(0, len(padded), 8)):
            bits = sum(code << width * i for i, code in enumerate(group))
            compressed += bits.to_bytes(math.ceil(len(group) * width / 8), "little")
    return bytes(compressed)


def catalog_row(name: str, file_type: str, start: int | None, end: int | None) -> tuple:
    stem, _, extension = name.rpartition(".")
    return name, file_type, f"/tmp/gnss/{stem}_{start}_{end}.{extension}", start, end


def products(day_start: int = MIDNIGHT) -> list[tuple]:
    """Build catalog rows for one day's navigation, orbit, clock and ionosphere map products."""
    file_types = {"nav": "rinex", "sp3": "sp3", "clk": "clk", "ion": "ionex"}
    return [
        catalog_row(f"world.{extension}", file_type, day_start, day_start + DAY - 1)
        for extension, file_type in file_types.items()
    ]


def daily_observation(name: str, day_start: int = MIDNIGHT) -> tuple:
    return catalog_row(name, "obs", day_start, day_start + DAY - 30)


def deliveries(files: Iterable[tuple[str, str | bytes | None]]) -> list[tuple]:
    """Build incoming file or archive rows from (path, content) pairs, with IDs starting at 1 in arrival order."""
    return [
        (file_id, path, to_datetime(MIDNIGHT + file_id), content)
        for file_id, (path, content) in enumerate(files, start=1)
    ]


def solution_line(time: int, height: float = 100.0) -> str:
    return f"{to_datetime(time):%Y/%m/%d %H:%M:%S}.000   47.5   8.25 {height:10.4f}  6  9  0.1 0.2 0.3 0.0 0.0 0.0  0.00 0.0"


def solver_run(
    run_id: int, observation: tuple, config: str = "PPP.conf", exit_code: int | None = 0
) -> tuple:
    """Build a ten-second solver run for an observation's catalog row. Start times increase with `run_id`."""
    name, _, path, *_ = observation
    return (
        run_id,
        1,
        name,
        path,
        config,
        "worker-1",
        to_datetime(MIDNIGHT + run_id),
        10.0,
        exit_code,
        "error: made up",
    )


def position(name: str, time: int, **overrides: float) -> tuple:
    """Build a precise position row at latitude and longitude 0, with optional column overrides."""
    defaults = dict.fromkeys(SOLUTION_COLUMNS, 0.0) | {
        "q": 6,
        "ns": 9,
        "sdn_m": 0.01,
        "sde_m": 0.01,
        "sdu_m": 0.02,
    }
    return name, time, *map(float, (defaults | overrides).values())
