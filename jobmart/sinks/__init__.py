"""Writers: the table folder (lake), CSV exports, JSON reports, topic publishing."""
