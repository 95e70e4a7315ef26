"""Jobs that read and write stored layers: bronze, silver, gold and refresh."""
