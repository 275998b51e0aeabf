"""The three-minute rule as stream state: the submissions of one store, price
and quantity, in slices of an hour.

A row opens the slice it falls in.  What that slice accepted last is all the
next one needs, so a late row is folded in where it belongs and goes no further
than its effects do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SLICE_MS = 3_600_000

Slice = tuple[list[int], list[int], list[bool]]


def fold_slices(new: pd.DataFrame, window: int, load: Callable[[int], Slice | None], save: Callable[[int, Slice], None]) -> dict[int, bool]:
    """Fold the new rows (``t_ms``, ``seq``) of one key into its slices and
    return the decisions that are new or changed, by ``seq``.  A row repeats
    one that was accepted less than ``window`` milliseconds before it.

    A slice is (times, sequence numbers, duplicates) in order of time; ``load``
    and ``save`` read and keep it by its number.
    """
    changed = {}
    arrived = {int(number): rows for number, rows in new.groupby(new["t_ms"] // SLICE_MS)}
    todo = sorted(arrived, reverse=True)
    while todo:
        number = todo.pop()
        times, seqs, duplicates = load(number) or ([], [], [])
        before = dict(zip(seqs, duplicates))
        rows = {(t, s) for t, s in zip(times, seqs)}
        if number in arrived:
            rows |= {(int(t), int(s)) for t, s in zip(arrived[number]["t_ms"], arrived[number]["seq"]) if s not in before}
        if not rows:
            continue
        rows = sorted(rows)
        last = None
        if rows[0][0] - number * SLICE_MS < window:
            accepted = [t for t, is_duplicate in zip(*(load(number - 1) or ([], [], []))[::2]) if not is_duplicate]
            last = accepted[-1] if accepted else None
        after = []
        for t, _ in rows:
            after.append(last is not None and t - last < window)
            last = last if after[-1] else t
        decided = {s: d for (_, s), d in zip(rows, after) if before.get(s) != d}
        if not decided:
            continue
        changed |= decided
        save(number, ([t for t, _ in rows], [s for _, s in rows], after))
        # What was accepted last, before or now, may reach into the next slice.
        ends = [t for t, d in [*zip(times, duplicates), *zip((t for t, _ in rows), after)] if not d]
        if any(t + window > (number + 1) * SLICE_MS for t in ends) and number + 1 not in todo:
            todo.append(number + 1)
    return changed


class RepeatedSales(StatefulProcessor):
    """Folds each key's submissions in slices of the state."""

    def __init__(self, window: int):
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.slices = handle.getMapState("slices", "number long", "t_ms array<long>, seq array<long>, is_duplicate array<boolean>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: object) -> Iterator[pd.DataFrame]:
        def load(number: int) -> Slice | None:
            held = self.slices.getValue((number,)) if self.slices.containsKey((number,)) else None
            return held and tuple(map(list, held))

        changed = fold_slices(pd.concat(list(rows)), self.window, load, lambda number, held: self.slices.updateValue((number,), held))
        if changed:
            yield pd.DataFrame({"seq": list(changed), "is_duplicate": list(changed.values())})

    def close(self) -> None:
        pass
