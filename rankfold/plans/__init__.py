"""Pipeline stages for the study, built from operators and persisted to a workspace so runs can resume."""
