"""The report profile: headings, platform labels and layout constants of one publisher family.

Profiles are configuration, read from two small tables (``report_headings`` and
``platform_labels``). They are turned into literal column expressions, so matching a
page against them needs no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PlatformLabel:
    label: str
    match_rank: int
    opens_section: bool
    is_default: bool


@dataclass(frozen=True)
class ReportProfile:
    """What a run needs to know about the reports it reads."""

    headings: tuple[tuple[int, str], ...]
    labels: tuple[PlatformLabel, ...]
    grid_width: int = 5
    text_layout_max_cells: int = 4

    def __post_init__(self) -> None:
        defaults = [lab for lab in self.labels if lab.is_default]
        if len(defaults) != 1:
            raise ValueError(f"a profile needs exactly one default platform label, got {len(defaults)}")
        if not self.headings:
            raise ValueError("a profile needs at least one heading")

    @classmethod
    def from_tables(cls, headings: DataFrame, labels: DataFrame) -> "ReportProfile":
        """Load a profile from its two tables, which describe how reports are printed."""
        heading_rows = headings.select("heading_id", "heading").collect()
        label_rows = labels.select("label", "match_rank", "opens_section", "is_default").collect()
        return cls(
            headings=tuple(sorted((int(r.heading_id), r.heading) for r in heading_rows)),
            labels=tuple(
                sorted(
                    (
                        PlatformLabel(r.label, int(r.match_rank), bool(r.opens_section), bool(r.is_default))
                        for r in label_rows
                    ),
                    key=lambda lab: (lab.match_rank, lab.label),
                )
            ),
        )

    @property
    def default_label(self) -> str:
        return next(lab.label for lab in self.labels if lab.is_default)

    @property
    def section_labels(self) -> tuple[str, ...]:
        return tuple(lab.label for lab in self.labels if lab.opens_section)

    @property
    def label_names(self) -> tuple[str, ...]:
        return tuple(lab.label for lab in self.labels)

    def heading_id(self, text: Column) -> Column:
        """Smallest id of a heading contained in the text, case ignored; NULL when none."""
        lowered = F.lower(text)
        hits = [F.when(lowered.contains(F.lower(F.lit(h))), F.lit(hid)) for hid, h in self.headings]
        return hits[0] if len(hits) == 1 else F.least(*hits)

    def _labels_by_words(self) -> dict[int, list[str]]:
        """Labels by their number of words, without those that a shorter one before them always beats."""
        places = {name: place for place, name in reversed(list(enumerate(self.label_names)))}
        by_words: dict[int, list[str]] = {}
        for name, place in places.items():
            words = name.split(" ")
            if all(places.get(" ".join(words[:n]), place) >= place for n in range(1, len(words))):
                by_words.setdefault(len(words), []).append(name)
        return by_words

    def line_platform(self, line: Column) -> Column:
        """First label, in match-rank order, equal to the line or followed in it by a space.

        The beginnings of the line are looked up among the labels, the longest first. So the
        expression grows with the words of a label, not with the number of labels.
        """
        beginnings = [(F.substring_index(line, " ", n), names) for n, names in sorted(self._labels_by_words().items(), reverse=True)]
        return F.coalesce(*(F.when(beginning.isin(names), beginning) for beginning, names in beginnings))

    def is_section_label(self, cell: Column) -> Column:
        sections = self.section_labels
        if not sections:
            return F.lit(False)
        return F.coalesce(cell.isin(*sections), F.lit(False))
