"""At which frequencies each turbine's gearbox vibrates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.schema import CHANNELS


def vibration_spectrum(lines: DataFrame, width: int = 64) -> DataFrame:
    """(file_name, channel, frequency, windows, power): the mean power of a sensor file's windows.

    A window is ``width`` (an even number of) lines that follow each other, the first
    starting at line 1. It counts for a channel if each of its lines is there once and
    holds a finite number. The frequency is in cycles per window. The power is that of
    the discrete Fourier transform over the squared width.

    Windows are shuffled, not files, so a turbine with most of the lines is no hot spot.
    Each task adds up the windows of a file before they meet.
    """
    if width < 2 or width % 2:
        raise ValueError("the window width must be an even number")
    place = F.col("line_no") - 1
    numbered = lines.filter("line_no > 0").select(
        "file_name", F.floor(place / width).alias("window"), F.struct((place % width).alias("at"), *CHANNELS).alias("line")
    )
    windows = numbered.groupBy("file_name", "window").agg(F.sort_array(F.collect_list("line")).alias("lines"))
    # As many lines as places, and all places different: each line is there once.
    whole = (F.size("lines") == width) & (F.size(F.array_distinct("lines.at")) == width)
    samples = windows.filter(whole).select("file_name", *[F.col(f"lines.{c}").alias(c) for c in CHANNELS])

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for channel in CHANNELS if len(batch) else []:
                values = np.array([np.asarray(x, dtype=float) for x in batch[channel]])
                usable = np.isfinite(values).all(axis=1)
                power = np.abs(np.fft.rfft(values[usable], axis=1) / width) ** 2
                sums = pd.DataFrame(power).groupby(batch["file_name"][usable].to_numpy(), dropna=False)
                for (name, total), n in zip(sums.sum().iterrows(), sums.size()):
                    yield pd.DataFrame({"file_name": [name], "channel": [channel], "windows": [n], "powers": [total.tolist()]})

    parts = samples.mapInPandas(transform, "file_name string, channel string, windows long, powers array<double>")
    each = parts.select("file_name", "channel", "windows", F.posexplode("powers").alias("frequency", "power"))
    total = F.sum("windows")
    return each.groupBy("file_name", "channel", "frequency").agg(total.alias("windows"), (F.sum("power") / total).alias("power"))
