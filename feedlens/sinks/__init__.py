"""Writers: table appends, overwrites and merges, and pipe-separated reports."""
