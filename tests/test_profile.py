"""Platform labels of large profiles, against trying one label after another."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyforge.profile import PlatformLabel, ReportProfile


def test_line_platform_with_600_labels(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["Arc", "Solace", "Pocket", "Twin", "U", "2", "3D", "Mini", "arc", ""])
    names = {" ".join(word() for _ in range(rng.randrange(1, 5))) for _ in range(1500)}
    names = rng.sample(sorted(names), 600)
    labels = tuple(PlatformLabel(name, k, False, k == 0) for k, name in enumerate(names))
    lines = [*names, *(" ".join(word() for _ in range(rng.randrange(1, 7))) for _ in range(2000)), "", "Arcade", "Solace Portables"]
    want = {line: next((n for n in names if line == n or line.startswith(n + " ")), None) for line in lines}
    frame = spark.createDataFrame([(line,) for line in [*want, None]], "line string")
    got = {r.line: r.platform for r in frame.select("line", ReportProfile(((1, "Sales"),), labels).line_platform(F.col("line")).alias("platform")).collect()}
    assert got.pop(None) is None
    assert got == want
    assert len(set(want.values())) > 100 and None in want.values()
