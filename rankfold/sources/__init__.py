"""Readers for the raw inputs."""

from rankfold.sources.raw import DerivedSource, FrameSource, RawTables, Source
from rankfold.sources.signal_files import SignalFiles

__all__ = ["DerivedSource", "FrameSource", "RawTables", "SignalFiles", "Source"]
