"""Building blocks for scalable query plans: size checks, lineage truncation and row packing."""
