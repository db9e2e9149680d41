-- Named profile fields of every user; of repeated fields the lowest text.
SELECT u.id AS userid,
       min(p.data) FILTER (p.fieldid = 6) AS assessor_group,
       min(p.data) FILTER (p.fieldid = 9) AS primary_supervisor,
       min(p.data) FILTER (p.fieldid = 10) AS member_number,
       min(p.data) FILTER (p.fieldid = 11) AS secondary_supervisor,
       min(p.data) FILTER (p.fieldid = 12) AS hidden
FROM lms_users u LEFT JOIN profile_data p ON p.userid = u.id
GROUP BY u.id
