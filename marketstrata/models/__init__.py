"""The 17 models: nine staging views, the five tables of the star schema and three BI views."""
