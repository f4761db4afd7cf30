"""Writers for the job's outputs: late-data lines, index documents, quarantine and report tables."""
