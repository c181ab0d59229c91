-- Work -> host venue edges for works with a venue.
SELECT string_split(id, '.org/')[-1] AS openalex_work_id, string_split(host_venue.id, '.org/')[-1] AS host_oa_venue_id
FROM openalex_works WHERE host_venue.id IS NOT NULL
