"""Writers for plain, labelled and per-window text."""
