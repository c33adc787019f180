"""The pipelines, as lazy DataFrame transformations over the record tables."""
