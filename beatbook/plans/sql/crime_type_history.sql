-- The crime type history after the yearly snapshots.
WITH sightings AS {yearly_crime_types}
FROM {versions_of_sightings}
