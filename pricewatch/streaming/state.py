"""Per-good state machine of the streaming change log.

The state of a good is (last run processed, last logged price, sum and count
of logged prices).  Input rows are already reduced to one row per good and
run; runs at or before the last processed run are late and ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd

from pricewatch.schemas import CHANGE_LOG_COLUMNS

OUT_COLUMNS = CHANGE_LOG_COLUMNS + ["kind", "late_rows", "batch_epoch"]
OUT_SCHEMA = ("market string, run_id int, good_id string, price_from int, price_to int, "
              "avg_price int, title string, url string, load_date string, load_time string, "
              "kind string, late_rows long, batch_epoch long")
STATE_SCHEMA = "last_run int, last_price int, price_sum long, price_count long"
COLUMNS = ["run_id", "price_from", "title", "url", "load_date", "load_time", "n_rows", "batch_epoch"]


def _present(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))


def _choose(batches: Iterator[pd.DataFrame]):
    """Per run: the chosen row, the raw rows behind it and the latest epoch.

    The choice is the replay's: lowest price, then title (nulls last), url,
    load date and time.  Plain Python over column lists: a group holds at
    most a few rows per run, so this beats per-group pandas operations.
    """
    best, rows_of, epoch_of = {}, {}, {}
    for pdf in batches:
        for run, price, title, url, ld, lt, n, ep in zip(*(pdf[c].tolist() for c in COLUMNS)):
            run, n, ep = int(run), int(n), int(ep)
            title = title if _present(title) else None
            order = (int(price), title is None, title or "", url or "", ld or "", lt or "")
            rows_of[run] = rows_of.get(run, 0) + n
            epoch_of[run] = max(epoch_of.get(run, ep), ep)
            if run not in best or order < best[run][0]:
                best[run] = (order, (int(price), title, url, ld, lt))
    return best, rows_of, epoch_of


def advance(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Log the good's new runs in order; emit changes and a count of late rows."""
    market, good_id = key
    best, rows_of, epoch_of = _choose(batches)
    if not best:
        return
    if state.exists:
        last_run, last_price, total, count = state.get
    else:
        last_run, last_price, total, count = None, None, 0, 0

    out, late = [], 0
    for run in sorted(best):
        price, title, url, load_date, load_time = best[run][1]
        if last_run is not None and run <= last_run:
            late += rows_of[run]
            continue
        if last_run is None or price != last_price:
            avg = math.trunc(total / count) if count else None
            out.append((market, run, good_id, last_price if count else None, price, avg,
                        title, url, load_date, load_time, "change", 0, epoch_of[run]))
            total += price
            count += 1
            last_price = price
        last_run = run
    if late:
        out.append((market, None, good_id, None, None, None, None, None, None, None,
                    "late", late, max(epoch_of.values())))
    state.update((last_run, last_price, total, count))
    if out:
        yield pd.DataFrame(out, columns=OUT_COLUMNS)
