"""Sources and sinks: record tables, delimited files, shards and dated exports."""

from ehr_harmonize.sources.cdm import Cdm, load_cdm, scan_table

__all__ = ["Cdm", "load_cdm", "scan_table"]
