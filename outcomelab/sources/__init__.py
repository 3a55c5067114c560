"""Readers and writers: bulk CSV lines, the keyed store, reports and scorecards."""
