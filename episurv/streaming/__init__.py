"""Tables updated incrementally by Structured Streaming as new raw files arrive."""

from episurv.streaming.cases import LiveCaseIncrements, LiveStateCounts
from episurv.streaming.live_table import LiveTable
from episurv.streaming.samples import LiveSequences, LiveWeeklySampleCounts
from episurv.streaming.wastewater import LiveLineageSightings, LiveWastewaterLoad

__all__ = [
    "LiveCaseIncrements",
    "LiveLineageSightings",
    "LiveSequences",
    "LiveStateCounts",
    "LiveTable",
    "LiveWastewaterLoad",
    "LiveWeeklySampleCounts",
]
