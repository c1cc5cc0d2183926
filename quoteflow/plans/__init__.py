"""Plans: jobs that read a data folder and compose operators into one logical plan each."""
