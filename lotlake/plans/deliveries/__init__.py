"""Incremental table updates for new, late-arriving and corrected rows."""
