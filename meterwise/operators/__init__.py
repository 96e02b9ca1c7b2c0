"""DataFrame transforms: cleaning, trimming, windows, reports, zones, corrections, sketches."""
