"""The daily price fact of one symbol, kept in Spark's checkpointed state.

A symbol's bars lie in blocks of BLOCK_DAYS days.  A batch reads the blocks of the bars that it
changes and as many neighbours as the 20-bar windows reach into, however long the history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

DAY = 86_400
BLOCK_DAYS = 32
PERIOD, VOL_ROWS = 5, 20
BAR = np.dtype([("ts", np.int64), ("close", np.float64), ("load_ts", np.int64)])
OUTPUT = "symbol string, date date, close double, ret_d1 double, ret_5d double, vol_20d double"


class PriceReturns(StatefulProcessor):
    """Takes new bars (`ts`, `close`, `load_ts` in microseconds) and returns the fact's rows that they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "block long", "bars binary")
        self.numbers = handle.getValueState("numbers", "blocks binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = np.concatenate([np.rec.fromarrays([part[c].to_numpy(BAR[c]) for c in BAR.names], dtype=BAR) for part in rows])
        numbers = np.frombuffer(self.numbers.get()[0], np.int64) if self.numbers.exists() else np.zeros(0, np.int64)
        block = new["ts"] // (DAY * BLOCK_DAYS)
        held: dict[int, np.ndarray] = {}
        changed: list[np.ndarray] = []
        for number in np.unique(block).tolist():
            before = self._read(number) if number in numbers else np.zeros(0, BAR)
            after = latest(np.concatenate((before, new[block == number])))
            held[number] = after
            if not np.array_equal(before, after):
                self.blocks.updateValue((number,), (after.tobytes(),))
                changed.append(_changed_days(before, after))
        grown = np.union1d(numbers, block)
        if len(grown) > len(numbers):
            self.numbers.update((grown.tobytes(),))
        out = self._affected(np.concatenate([*changed, np.zeros(0, np.int64)]), grown, held)
        out.insert(0, "symbol", key[0])
        yield out

    def _read(self, number: int) -> np.ndarray:
        return np.frombuffer(self.blocks.getValue((number,))[0], BAR)

    def _affected(self, days: np.ndarray, numbers: np.ndarray, held: dict[int, np.ndarray]) -> pd.DataFrame:
        """The fact's rows whose windows hold one of the changed days, which ascend."""
        parts, done = [fact_rows(np.zeros(0, BAR))], -1

        def bars(at: int) -> np.ndarray:
            number = int(numbers[at])
            if number not in held:
                held[number] = self._read(number)
            return held[number]

        at_block = np.searchsorted(numbers, days // BLOCK_DAYS)
        for at in np.unique(at_block).tolist():
            first, last = at, at
            count = 0
            while first > 0 and count <= VOL_ROWS:  # days before the changed ones
                first -= 1
                count += _days(bars(first))
            count = 0
            while last < len(numbers) - 1 and count < VOL_ROWS:  # days after them
                last += 1
                count += _days(bars(last))
            rows = fact_rows(np.concatenate([bars(i) for i in range(first, last + 1)]))
            place = np.searchsorted(rows["day"], days[at_block == at])
            touched = np.unique(np.add.outer(place, np.arange(VOL_ROWS + 1)))
            rows = rows.iloc[touched[touched < len(rows)]]
            parts.append(rows[rows["day"] > done])  # what an earlier block has given already is left out
            done = max(done, int(rows["day"].max()))
        out = pd.concat(parts) if len(parts) > 1 else parts[0]
        out.insert(0, "date", pd.to_datetime(out.pop("day"), unit="D").dt.date)
        return out

    def close(self) -> None:
        pass


def latest(bars: np.ndarray) -> np.ndarray:
    """One bar for each `ts`, that of the latest load, in order."""
    bars = bars[np.lexsort((bars["load_ts"], bars["ts"]))]
    return bars[np.append(bars["ts"][1:] != bars["ts"][:-1], True)[: len(bars)]]


def _days(bars: np.ndarray) -> int:
    return len(np.unique(bars["ts"] // DAY))


def _changed_days(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Days with a bar that is new or has another close."""
    place = np.searchsorted(before["ts"], after["ts"])
    same = np.zeros(len(after), bool)
    inside = np.flatnonzero(place < len(before))
    old = before[place[inside]]
    same[inside] = (old["ts"] == after["ts"][inside]) & ((old["close"] == after["close"][inside]) | (np.isnan(old["close"]) & np.isnan(after["close"][inside])))
    return np.unique(after["ts"][~same] // DAY)


def fact_rows(bars: np.ndarray) -> pd.DataFrame:
    """`day`, `close` and the returns of ordered bars, the last of each day; NaN where there is no value."""
    day = bars["ts"] // DAY
    last = np.append(day[1:] != day[:-1], True)[: len(bars)]
    rows = pd.DataFrame({"day": day[last], "close": bars["close"][last].astype(np.float64)})
    for name, back in (("ret_d1", 1), ("ret_5d", PERIOD)):
        rows[name] = rows["close"] / rows["close"].shift(back).replace(0.0, np.nan) - 1
    # Windows are summed one by one: a running sum would carry rounding errors along.
    size = np.abs(np.append(np.full(VOL_ROWS, np.nan), rows["ret_d1"]))
    windows = np.lib.stride_tricks.sliding_window_view(size, VOL_ROWS)[1:]
    counts = (~np.isnan(windows)).sum(1)
    rows["vol_20d"] = np.where(counts > 0, np.nansum(windows, 1) / np.maximum(counts, 1), np.nan)
    return rows
