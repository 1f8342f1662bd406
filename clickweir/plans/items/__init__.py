"""Item popularity analytics: top-N rankings, trends, browsing paths and recommendations."""
