"""Source descriptors and readers (files and JDBC)."""

from cellwise.sources.descriptors import SOURCES, SourceDescriptor, descriptor
from cellwise.sources.files import read_source, read_sources

__all__ = ["SOURCES", "SourceDescriptor", "descriptor", "read_source", "read_sources"]
