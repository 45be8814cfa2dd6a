"""Jobs: ingestion, presentation tables, dominance analytics, audits,
race analytics, history, the drop pipeline and catalog demonstrations."""
