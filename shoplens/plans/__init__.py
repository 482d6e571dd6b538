"""Jobs: operators wired to tables on storage, and the multi-step chains
(publish the star, refresh the reports, load end to end)."""
