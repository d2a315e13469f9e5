"""Fixed schemas of the landed document exports.

Every table is read with its declared schema rather than an inferred one, so a
stray field in the export cannot change a job's output shape, and the scan can
prune nested columns it does not need.
"""

FILE = "struct<name:string,sourcePath:string>"

# An answer as stored in a submission's `answers` map. `value` and `remarks` are raw
# JSON text; a NULL column means the key was absent.
ANSWER = (
    "struct<qid:string,criteriaId:string,responseType:string,evidenceMethod:string,"
    "value:string,payload:struct<question:array<string>,labels:array<string>>,"
    f"remarks:string,gpsLocation:string,fileName:array<{FILE}>,"
    f"instanceFileName:array<array<{FILE}>>,maxScore:double,scoreAchieved:double,"
    "percentageScore:double,pointsBasedScoreInParent:double>"
)

# A matrix instance parsed from JSON text: child question id -> child answer. The
# polymorphic `value` and `remarks` stay variants so "1" and 1 remain different and
# a JSON null is told apart from an absent key.
MATRIX_CHILD = (
    "struct<qid:string,criteriaId:string,responseType:string,evidenceMethod:string,"
    "value:variant,payload:struct<question:array<string>,labels:array<string>>,"
    f"remarks:variant,gpsLocation:string,fileName:array<{FILE}>,"
    f"instanceFileName:array<array<{FILE}>>,maxScore:double,scoreAchieved:double,"
    "percentageScore:double,pointsBasedScoreInParent:double>"
)
MATRIX_VALUE = f"array<map<string,{MATRIX_CHILD}>>"
# The same instances with only the child value, kept as text: a string child value
# comes back unquoted, any other value as its JSON text (numbers as written).
MATRIX_VALUE_TEXT = "array<map<string,struct<value:string>>>"

OBSERVATION_SUBMISSIONS = (
    "_id string, status string, title string, submissionNumber bigint, createdBy string, "
    "createdAt timestamp, updatedAt timestamp, completedDate timestamp, observationId string, "
    "solutionId string, solutionExternalId string, programId string, programExternalId string, "
    "entityId string, entityExternalId string, entityType string, entityTypeId string, "
    "entityInformation struct<name:string,schoolTypes:array<string>,administrationTypes:array<string>>, "
    "appInformation struct<appName:string>, isAPrivateProgram boolean, isRubricDriven boolean, "
    "criteriaLevelReport boolean, pointsBasedMaxScore double, pointsBasedScoreAchieved double, "
    "pointsBasedPercentageScore double, "
    "evidencesStatus array<struct<name:string,notApplicable:boolean>>, "
    f"answers map<string,{ANSWER}>, "
    "themes array<struct<externalId:string,pointsBasedLevel:string,scoreAchieved:double>>, "
    "criteria array<struct<_id:string,name:string,description:string,score:string,"
    "scoreAchieved:double,rubric:struct<levels:map<string,struct<level:string,label:string>>>,"
    "`improvement-projects`:array<struct<_id:string,title:string,goal:string,externalId:string>>>>"
)

SURVEY_SUBMISSIONS = (
    "_id string, status string, createdBy string, createdAt timestamp, updatedAt timestamp, "
    "completedDate timestamp, surveyId string, solutionId string, solutionExternalId string, "
    "programId string, programExternalId string, isAPrivateProgram boolean, "
    "appInformation struct<appName:string>, pointsBasedMaxScore double, "
    "pointsBasedScoreAchieved double, pointsBasedPercentageScore double, "
    f"answers map<string,{ANSWER}>"
)

PROJECTS = (
    "_id string, projectTemplateId string, title string, description string, status string, "
    "userId string, programId string, programExternalId string, "
    "solutionInformation struct<name:string>, programInformation struct<name:string>, "
    "metaInformation struct<duration:string,goal:string>, createdAt timestamp, "
    "updatedAt timestamp, syncedAt timestamp, isDeleted boolean, isAPrivateProgram boolean, "
    "hasAcceptedTAndC boolean, categories array<struct<name:string>>, "
    "tasks array<struct<_id:string,name:string,assignee:string,startDate:string,endDate:string,"
    "syncedAt:timestamp,status:string,isDeleted:boolean,remarks:string,"
    "attachments:array<struct<sourcePath:string>>,"
    "children:array<struct<_id:string,name:string,startDate:string,endDate:string,"
    "syncedAt:timestamp,status:string,isDeleted:boolean>>>>"
)

NOTIFICATIONS = (
    "msg_offset bigint, topic string, msg_partition int, msg_ts timestamp, "
    "msg_key binary, msg_value binary"
)

USER_PROFILES = "user_id string, profile map<string,string>"

USER_ROLES = (
    "_id string, _index string, _type string, _source struct<data:struct<userId:string,"
    "roles:array<struct<roleId:string,code:string,entities:array<string>>>>>"
)

ENTITIES = (
    "_id string, entityType string, entityTypeId string, "
    "metaInformation struct<externalId:string,name:string,gpsLocation:string,"
    "schoolTypes:array<string>,administrationTypes:array<string>>, "
    "relatedEntities array<struct<_id:string,entityType:string,"
    "metaInformation:struct<id:string,name:string,externalId:string>>>, "
    "telemetry_entities array<map<string,string>>"
)

# A theme node. `children` is JSON text of a list of nodes of the same shape.
THEME = (
    "struct<type:string,externalId:string,name:string,children:string,"
    "criteria:array<struct<criteriaId:string>>>"
)

SOLUTIONS = (
    "_id string, externalId string, type string, name string, description string, "
    "programId string, scoringSystem string, isRubricDriven boolean, "
    "sections map<string,string>, "
    "questionSequenceByEcm map<string,map<string,array<string>>>, "
    f"themes array<{THEME}>"
)

QUESTIONS = (
    "_id string, externalId string, question array<string>, responseType string, "
    "criteriaId string, options array<struct<value:string,label:string>>"
)

CRITERIA_QUESTIONS = (
    "_id string, externalId string, name string, description string, "
    "evidences array<struct<code:string,sections:array<struct<code:string,"
    "questions:array<struct<_id:string>>>>>>"
)

PROGRAMS = "_id string, externalId string, name string, description string, isAPrivateProgram boolean"

ACTIVITIES = "_id string, name string"

ROLES = "_id string, code string, title string"

TABLES = {
    "observation_submissions": OBSERVATION_SUBMISSIONS,
    "survey_submissions": SURVEY_SUBMISSIONS,
    "projects": PROJECTS,
    "notifications": NOTIFICATIONS,
    "user_profiles": USER_PROFILES,
    "user_roles": USER_ROLES,
    "entities": ENTITIES,
    "observations": ACTIVITIES,
    "surveys": ACTIVITIES,
    "solutions": SOLUTIONS,
    "questions": QUESTIONS,
    "criteria_questions": CRITERIA_QUESTIONS,
    "programs": PROGRAMS,
    "roles": ROLES,
}
