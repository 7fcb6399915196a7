"""Full builds and incremental updates for the staging tables and the two marts."""
