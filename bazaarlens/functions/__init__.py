"""Column expressions shared by the jobs: null rules, time, money bands and text cleaning."""
