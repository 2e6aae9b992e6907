"""Analysis of measured power output and its drivers."""
