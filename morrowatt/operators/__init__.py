"""DataFrame transformations over long-format tables keyed by `load_area` and `ts`."""
