"""End-to-end jobs.  Each reads the raw tables from a folder given as an
argument, writes what the job produces under an output folder, and returns
a DataFrame of its result."""
