"""Field layouts of the tab-delimited logs.

Each log line is read by zero-based field position; positions that are not
listed are never read.  Numeric fields must parse, text fields are taken as
written (an empty field is an empty string).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    """Where each column of a log sits in its delimited line."""

    source: str
    min_fields: int
    longs: dict[int, str] = field(default_factory=dict)
    ints: dict[int, str] = field(default_factory=dict)
    texts: dict[int, str] = field(default_factory=dict)
    columns: tuple[str, ...] = ()

    def numeric_positions(self) -> list[tuple[int, str]]:
        """(position, "long" or "int") for every numeric field, in position order."""
        kinds = [(p, "long") for p in self.longs] + [(p, "int") for p in self.ints]
        return sorted(kinds)


# Clicks: click_ts [0], uid [2], referrer [4], url [5]; at least 6 fields.
CLICK = Layout(
    source="click", min_fields=6,
    longs={0: "click_ts"}, texts={2: "uid", 4: "referrer", 5: "url"},
    columns=("click_ts", "uid", "referrer", "url"),
)

# Detail-page impressions: show_ts [0], item [3], uid [5], group_id [8], slot [9]; at least 10.
DETAIL = Layout(
    source="detail", min_fields=10,
    longs={0: "show_ts"}, ints={8: "group_id", 9: "slot"}, texts={3: "item", 5: "uid"},
    columns=("show_ts", "item", "uid", "group_id", "slot"),
)

# Web feed impressions: show_ts [0], uid [2], channel [4], page [5], item [7],
# group_id [8], slot [9]; at least 10.
WEB = Layout(
    source="web", min_fields=10,
    longs={0: "show_ts"}, ints={5: "page", 8: "group_id", 9: "slot"},
    texts={2: "uid", 4: "channel", 7: "item"},
    columns=("show_ts", "uid", "channel", "page", "item", "group_id", "slot"),
)

# App feed impressions: show_ts [0], uid [4], channel [5], page [6], item [8],
# group_id [9], slot [10]; at least 11.
APP = Layout(
    source="app", min_fields=11,
    longs={0: "show_ts"}, ints={6: "page", 9: "group_id", 10: "slot"},
    texts={4: "uid", 5: "channel", 8: "item"},
    columns=("show_ts", "uid", "channel", "page", "item", "group_id", "slot"),
)

LAYOUTS = {layout.source: layout for layout in (CLICK, DETAIL, WEB, APP)}

LOG_DELIMITER = "\t"
PAIR_DELIMITER = "\u0001"
