"""DataFrame -> DataFrame building blocks of the fund analytics jobs."""
