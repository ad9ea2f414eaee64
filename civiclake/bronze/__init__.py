"""Bronze layer: append-only storage of every delivered record, typed but otherwise unmodified."""
