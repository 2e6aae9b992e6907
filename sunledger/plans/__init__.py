"""The jobs: operators wired to input tables and output folders.

Every job is a function of a session and a data folder that returns a DataFrame.
A job that stores tables takes `output`; without it they go to a scratch folder
that lasts as long as the application.
"""
